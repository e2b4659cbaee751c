-- uses: silver_credits
SELECT sk_id_curr, region_population_relative, amt_credit, target, rank_credit_region
FROM silver_credits
WHERE rank_credit_region <= 10
