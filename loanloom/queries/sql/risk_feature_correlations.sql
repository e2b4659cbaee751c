-- uses: risk_mart_values
WITH features AS (
    SELECT unnest(['target', 'amt_credit', 'amt_income_total', 'nb_credits_externes', 'total_days_credit',
        'avg_payment', 'nb_paiements', 'rank_credit_region']) AS name
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
        CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1 THEN corr(a.value, b.value) END
            AS correlation
    FROM risk_mart_values AS a JOIN risk_mart_values AS b USING (sk_id_curr)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY ALL
)
SELECT a.name AS feature_a, b.name AS feature_b, coalesce(n, 0) AS n_clients, correlation
FROM features AS a
JOIN features AS b ON a.name < b.name
LEFT JOIN measured ON feature_a = a.name AND feature_b = b.name
