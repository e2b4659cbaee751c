WITH delays AS (
    SELECT *, CASE WHEN days_entry_payment < days_instalment THEN 0
        ELSE days_entry_payment::BIGINT - days_instalment END AS delay
    FROM installments_payments
    WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr, count(*) - count(days_entry_payment) AS n_unpaid, count(delay) AS n_dated,
    count(*) FILTER (delay > 0) AS n_late, n_late / nullif(n_dated, 0) AS late_share,
    avg(delay) AS avg_delay, max(delay) AS max_delay,
    avg(sign(delay)) FILTER (days_instalment >= -365) AS recent_late_share
FROM delays
GROUP BY sk_id_curr
