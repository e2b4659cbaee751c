-- uses: silver_credits
SELECT sk_id_curr, target, amt_credit, amt_income_total, name_contract_type, code_gender, rank_credit_region
FROM silver_credits
WHERE nb_credits_externes IS NULL
