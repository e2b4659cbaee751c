-- uses: open_loans, monthly_chain
-- The chain is followed month by month, until the longest horizon or until next to no chance is left to move.
WITH RECURSIVE staged AS (
    SELECT *, CASE WHEN dpd <= 30 THEN 1 WHEN dpd <= 90 THEN 2 ELSE 3 END AS stage,
        CASE WHEN dpd <= 0 THEN 0 WHEN dpd <= 30 THEN 1 WHEN dpd <= 60 THEN 2 ELSE 3 END AS start_bucket,
        if(dpd <= 30, least(months_left, 12), months_left) AS horizon, instalment * months_left AS owed
    FROM open_loans
), spread AS (
    SELECT DISTINCT product, from_bucket AS start_bucket, 0 AS horizon, from_bucket, 1::DOUBLE AS chance
    FROM monthly_chain WHERE from_bucket < 4
    UNION ALL
    SELECT product, start_bucket, horizon + 1, to_bucket, sum(chance * rate)
    FROM spread JOIN monthly_chain USING (product, from_bucket)
    WHERE horizon < (SELECT max(horizon) FROM staged WHERE stage < 3) AND from_bucket < 4 AND chance > 1e-13
    GROUP BY ALL
), priced AS (
    SELECT *, owed * 0.45 * if(stage = 3, 1, (
        SELECT sum(if(from_bucket = 4, chance, 0)) FROM spread
        WHERE product = loan.product AND start_bucket = loan.start_bucket AND horizon <= loan.horizon
    )) AS loss
    FROM staged AS loan
)
SELECT product, stage, count(*) AS n_loans, count(*) - count(loss) AS n_unpriced,
    coalesce(sum(owed), 0) AS exposure, coalesce(sum(loss), 0) AS provision,
    provision / nullif(exposure, 0) AS coverage
FROM priced
GROUP BY product, stage
