-- uses: distinct_credits
WITH refusals AS (
    SELECT DISTINCT sk_id_prev, sk_id_curr, days_decision
    FROM previous_application
    WHERE name_contract_status = 'Refused' AND sk_id_prev IS NOT NULL
)
SELECT sk_id_prev, sk_id_curr, days_decision, days_credit, coalesce(sum(amt_credit_sum), 0) AS external_credit,
    coalesce(bool_or(credit_day_overdue > 0 OR credit_active = 'Written off'), false) AS is_troubled
FROM refusals JOIN distinct_credits USING (sk_id_curr)
WHERE days_credit::BIGINT - days_decision BETWEEN 1 AND 90
GROUP BY sk_id_prev, sk_id_curr, days_decision, days_credit
QUALIFY row_number() OVER (PARTITION BY sk_id_prev, sk_id_curr, days_decision ORDER BY days_credit) = 1
