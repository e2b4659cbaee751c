SELECT sk_id_curr, count(*) AS n_requests, count(*) FILTER (name_contract_status = 'Approved') AS n_approved,
    count(*) FILTER (name_contract_status = 'Refused') AS n_refused, n_refused / n_requests AS refusal_rate,
    coalesce(sum(amt_credit) FILTER (name_contract_status = 'Approved'), 0) AS approved_credit,
    max(days_decision) AS last_decision_day,
    first(name_contract_status ORDER BY days_decision DESC NULLS LAST, sk_id_prev DESC NULLS LAST,
        name_contract_status DESC NULLS LAST) AS last_status
FROM previous_application
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
