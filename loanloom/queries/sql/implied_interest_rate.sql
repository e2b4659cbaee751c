WITH RECURSIVE loans AS (
    SELECT DISTINCT sk_id_prev, amt_credit, amt_annuity, cnt_payment FROM previous_application
    WHERE name_contract_status = 'Approved' AND sk_id_prev IS NOT NULL
        AND amt_credit > 0 AND amt_annuity > 0 AND cnt_payment > 0
), bisection AS (
    SELECT *, 0.50005::DOUBLE AS rate, 0.249975::DOUBLE AS step FROM loans
    UNION ALL
    SELECT sk_id_prev, amt_credit, amt_annuity, cnt_payment,
        rate + if(amt_annuity * (1 - pow(1 + rate, -cnt_payment)) / rate > amt_credit, step, -step), step / 2
    FROM bisection WHERE step > 1e-16
)
SELECT sk_id_prev, amt_credit, amt_annuity, cnt_payment,
    CASE WHEN amt_credit / amt_annuity
        BETWEEN 1 - pow(2, -cnt_payment) AND (1 - pow(1.0001, -cnt_payment)) / 0.0001 THEN rate END
        AS monthly_rate,
    pow(1 + monthly_rate, 12) - 1 AS annual_rate
FROM bisection
WHERE step <= 1e-16
