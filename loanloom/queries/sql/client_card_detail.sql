-- uses: valid_applications
SELECT * FROM valid_applications LEFT JOIN credit_card_balance USING (sk_id_curr)
