WITH months AS (
    SELECT sk_id_curr, months_balance, months_balance::BIGINT AS month,
        count(DISTINCT (product, sk_id_prev)) AS n_loans, max(sk_dpd) AS dpd
    FROM (
        SELECT *, 'pos' AS product FROM pos_cash_balance
        UNION ALL BY NAME
        SELECT *, 'card' AS product FROM credit_card_balance
    )
    WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL AND months_balance IS NOT NULL AND sk_dpd IS NOT NULL
    GROUP BY sk_id_curr, months_balance
), around AS (
    SELECT own.*, own.month - other.month AS months_back, other.dpd AS other_dpd
    FROM months AS own JOIN months AS other USING (sk_id_curr)
)
SELECT sk_id_curr, months_balance, n_loans, dpd,
    count(*) FILTER (months_back BETWEEN 0 AND 11) AS n_months_12m,
    count(*) FILTER (months_back BETWEEN 0 AND 11 AND other_dpd > 0) AS n_late_months_12m,
    max(other_dpd) FILTER (months_back BETWEEN 0 AND 11) AS worst_dpd_12m,
    min(months_back) FILTER (months_back >= 0 AND other_dpd > 0) AS months_since_late,
    max(other_dpd) FILTER (months_back BETWEEN -12 AND -1) AS worst_dpd_next_12m
FROM around
GROUP BY sk_id_curr, months_balance, n_loans, dpd
