-- uses: loan_months, default_chances
WITH today AS (
    SELECT product, bucket AS start_bucket, count(*) AS n FROM loan_months WHERE month = -1 GROUP BY ALL
)
SELECT product, start_bucket, horizon, coalesce(n, 0) AS n_loans, p_default, n_loans * p_default AS expected_defaults
FROM default_chances LEFT JOIN today USING (product, start_bucket)
WHERE horizon <= 24
