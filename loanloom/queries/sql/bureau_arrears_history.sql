WITH months AS (
    SELECT sk_id_curr, sk_id_bureau, months_balance, max(status)::INTEGER AS level
    FROM bureau JOIN bureau_balance USING (sk_id_bureau)
    WHERE sk_id_curr IS NOT NULL AND months_balance IS NOT NULL AND regexp_full_match(status, '[0-5]')
    GROUP BY ALL
)
SELECT sk_id_curr, count(DISTINCT sk_id_bureau) AS n_reported_credits, count(*) AS n_months,
    count(*) FILTER (level > 0) AS n_late_months, max(level) AS worst_level,
    max(level) FILTER (months_balance >= -11) AS worst_recent_level,
    max(months_balance) FILTER (level > 0) AS last_late_month
FROM months
GROUP BY sk_id_curr
