SELECT * FROM bureau LEFT JOIN bureau_balance USING (sk_id_bureau)
