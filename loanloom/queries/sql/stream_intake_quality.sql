WITH changes AS (
    SELECT DISTINCT *,
        CASE
            WHEN is_deleted THEN 'deleted'
            WHEN sk_id_curr IS NOT NULL AND amt_credit > 0 AND isfinite(amt_credit) AND target IN (0, 1)
                AND amt_income_total > 0 AND isfinite(amt_income_total) THEN 'accepted'
            ELSE 'rejected'
        END AS outcome
    FROM application_feed
)
SELECT date_trunc('hour', changed_at) AS hour_start, count(*) FILTER (outcome = 'accepted') AS n_accepted,
    count(*) FILTER (outcome = 'rejected') AS n_rejected, count(*) FILTER (outcome = 'deleted') AS n_deleted,
    count(*) FILTER (received_at - changed_at > INTERVAL 1 HOUR) AS n_late,
    coalesce(sum(amt_credit) FILTER (outcome = 'accepted'), 0) AS accepted_credit
FROM changes
GROUP BY ALL
