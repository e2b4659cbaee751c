WITH requests AS (
    SELECT sk_id_curr, sk_id_prev, max(days_decision) AS day, bool_or(name_contract_status = 'Refused') AS refused
    FROM previous_application
    WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL AND days_decision IS NOT NULL
    GROUP BY sk_id_curr, sk_id_prev
), spans AS (
    SELECT sk_id_curr, request.day, count(*) AS in_span,
        bool_or(other.refused AND other.day < request.day) AS is_retry
    FROM requests AS request JOIN requests AS other USING (sk_id_curr)
    WHERE request.day::BIGINT - other.day BETWEEN 0 AND 29
    GROUP BY sk_id_curr, request.sk_id_prev, request.day
)
SELECT sk_id_curr, count(*) AS n_requests, max(in_span) AS peak_requests,
    last(day ORDER BY in_span, day) AS peak_day, count(*) FILTER (is_retry) AS n_retries
FROM spans
GROUP BY sk_id_curr
HAVING peak_requests > 1
