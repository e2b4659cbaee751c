-- uses: arrears_roll_rates
-- The chance of each move between buckets in one month. Default is never left, nor is a bucket without moves.
SELECT product, from_bucket, coalesce(to_bucket, from_bucket) AS to_bucket, coalesce(roll_rate, 1) AS rate
FROM (SELECT DISTINCT product, unnest([0, 1, 2, 3, 4]) AS from_bucket FROM arrears_roll_rates)
LEFT JOIN (FROM arrears_roll_rates WHERE from_bucket < 4) USING (product, from_bucket)
