WITH entries AS (
    SELECT sk_id_prev, num_instalment_version, num_instalment_number, days_instalment, days_entry_payment,
        amt_instalment::VARCHAR::DECIMAL(38, 2) AS due,
        CASE WHEN days_entry_payment IS NOT NULL THEN amt_payment::VARCHAR::DECIMAL(38, 2) END AS paid
    FROM (SELECT DISTINCT * FROM installments_payments)
    WHERE sk_id_prev IS NOT NULL AND num_instalment_version IS NOT NULL AND num_instalment_number IS NOT NULL
), progress AS (
    SELECT *, paid IS NOT NULL
        AND sum(paid) OVER (instalment ORDER BY days_entry_payment) >= max(due) OVER instalment AS is_covered
    FROM entries
    WINDOW instalment AS (PARTITION BY sk_id_prev, num_instalment_version, num_instalment_number)
)
SELECT sk_id_prev, num_instalment_version, num_instalment_number, min(days_instalment) AS due_day,
    max(due)::DOUBLE AS amt_due, coalesce(sum(paid), 0)::DOUBLE AS amt_paid,
    min(days_entry_payment) FILTER (is_covered) AS settled_day,
    CASE WHEN settled_day < due_day THEN 0 ELSE settled_day::BIGINT - due_day END AS days_late
FROM progress
GROUP BY sk_id_prev, num_instalment_version, num_instalment_number
