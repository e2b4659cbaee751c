-- uses: silver_credits
SELECT sk_id_curr, target, amt_credit, amt_income_total, nb_credits_externes, total_days_credit,
    avg_payment, nb_paiements, rank_credit_region
FROM silver_credits
