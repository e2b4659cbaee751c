-- uses: loan_months
SELECT earlier.product, earlier.bucket AS from_bucket, later.bucket AS to_bucket, count(*) AS n_moves,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.product, earlier.bucket) AS roll_rate
FROM loan_months AS earlier
JOIN loan_months AS later
    ON later.product = earlier.product AND later.sk_id_prev = earlier.sk_id_prev
    AND later.month = earlier.month + 1
GROUP BY earlier.product, earlier.bucket, later.bucket
