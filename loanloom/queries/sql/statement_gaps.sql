-- uses: loan_months
WITH steps AS (
    SELECT *, month - lag(month) OVER (PARTITION BY product, sk_id_prev ORDER BY month) - 1 AS skipped
    FROM loan_months
)
SELECT product, sk_id_prev, min(month)::INTEGER AS first_month, max(month)::INTEGER AS last_month,
    sum(skipped)::BIGINT AS n_missing, count(*) FILTER (skipped > 0) AS n_gaps
FROM steps
GROUP BY product, sk_id_prev
HAVING n_gaps > 0
