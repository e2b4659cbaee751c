-- uses: valid_applications
SELECT * FROM valid_applications LEFT JOIN bureau USING (sk_id_curr)
