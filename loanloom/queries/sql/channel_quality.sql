-- uses: instalment_settlement, loan_months
WITH requests AS (
    FROM previous_application
    WHERE sk_id_prev IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sk_id_prev ORDER BY days_decision DESC NULLS LAST,
        name_contract_status DESC NULLS LAST, channel_type DESC NULLS LAST, name_contract_type DESC NULLS LAST) = 1
), outcomes AS (
    SELECT channel_type, name_contract_type, name_contract_status AS status,
        (SELECT max(dpd) > 30 FROM loan_months WHERE sk_id_prev = requests.sk_id_prev) AS went_bad,
        (SELECT bool_and(days_late IS NULL OR days_late > 30) FROM instalment_settlement
            WHERE sk_id_prev = requests.sk_id_prev AND num_instalment_number = 1 AND due_day < -30) AS missed_first
    FROM requests
)
SELECT channel_type, name_contract_type, count(*) AS n_requests, count(*) FILTER (status = 'Approved') AS n_loans,
    count(*) FILTER (status = 'Refused') / count(*) AS refusal_rate,
    n_loans / nullif(count(*) FILTER (status IN ('Approved', 'Withdrawn', 'Lapsed')), 0) AS take_up_rate,
    avg(missed_first::INTEGER) FILTER (status = 'Approved') AS first_payment_default_rate,
    avg(went_bad::INTEGER) FILTER (status = 'Approved') AS bad_rate
FROM outcomes
GROUP BY channel_type, name_contract_type
