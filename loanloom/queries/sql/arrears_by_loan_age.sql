-- uses: loan_months
WITH loans AS (
    SELECT product, max(dpd) > 30 AS went_bad,
        coalesce(min(month) FILTER (dpd > 30), max(month)) - min(month) AS exit_age
    FROM loan_months GROUP BY product, sk_id_prev
), ages AS (
    SELECT product, age_months, count(*) FILTER (exit_age >= age_months) AS n_at_risk,
        count(*) FILTER (exit_age = age_months AND went_bad) AS n_bad
    FROM (SELECT DISTINCT product, exit_age AS age_months FROM loans) JOIN loans USING (product)
    GROUP BY ALL
)
SELECT *, 1 - product(1 - n_bad / n_at_risk) OVER (PARTITION BY product ORDER BY age_months)
    AS cumulative_bad_rate
FROM ages
