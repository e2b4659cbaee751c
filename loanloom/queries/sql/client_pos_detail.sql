-- uses: valid_applications
SELECT * FROM valid_applications LEFT JOIN pos_cash_balance USING (sk_id_curr)
