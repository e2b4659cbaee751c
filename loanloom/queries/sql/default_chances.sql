-- uses: monthly_chain
-- The chance of being in default after 1 to 24 months, from each bucket of each product.
WITH RECURSIVE spread AS (
    SELECT DISTINCT product, from_bucket AS start_bucket, 0 AS horizon, from_bucket, 1::DOUBLE AS chance
    FROM monthly_chain WHERE from_bucket < 4
    UNION ALL
    SELECT product, start_bucket, horizon + 1, to_bucket, sum(chance * rate)
    FROM spread JOIN monthly_chain USING (product, from_bucket)
    WHERE horizon < 24
    GROUP BY ALL
)
SELECT product, start_bucket, horizon, coalesce(sum(chance) FILTER (from_bucket = 4), 0) AS p_default
FROM spread
WHERE horizon > 0
GROUP BY product, start_bucket, horizon
