WITH requests AS (
    SELECT DISTINCT sk_id_prev, sk_id_curr, days_decision FROM previous_application
    WHERE sk_id_prev IS NOT NULL AND sk_id_curr IS NOT NULL AND days_decision IS NOT NULL
), pairs AS (
    SELECT requests.*, days_credit, amt_credit_sum, coalesce(days_enddate_fact > days_decision, true) AS is_open
    FROM requests LEFT JOIN bureau ON bureau.sk_id_curr = requests.sk_id_curr AND days_credit < days_decision
)
SELECT sk_id_prev, sk_id_curr, days_decision, count(days_credit) AS n_earlier,
    count(days_credit) FILTER (is_open) AS n_open,
    coalesce(sum(amt_credit_sum) FILTER (is_open), 0) AS open_credit
FROM pairs
GROUP BY ALL
