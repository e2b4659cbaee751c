-- uses: dm_risque
SELECT sk_id_curr, nb_credits_externes IS NULL AS is_prospect, nb_credits_externes, total_days_credit
FROM dm_risque
