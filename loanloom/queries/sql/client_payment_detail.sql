-- uses: valid_applications
SELECT * FROM valid_applications LEFT JOIN installments_payments USING (sk_id_curr)
