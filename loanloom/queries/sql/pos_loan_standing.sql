WITH statements AS (
    SELECT *, row_number() OVER (PARTITION BY sk_id_curr, sk_id_prev ORDER BY months_balance DESC,
        sk_dpd DESC NULLS LAST, cnt_instalment_future DESC NULLS LAST) = 1 AS is_latest
    FROM pos_cash_balance
    WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL AND months_balance IS NOT NULL
)
SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS n_loans,
    count(*) FILTER (is_latest AND cnt_instalment_future > 0) AS n_open_loans,
    coalesce(sum(cnt_instalment_future) FILTER (is_latest AND cnt_instalment_future > 0), 0)::BIGINT
        AS instalments_left,
    max(sk_dpd) FILTER (is_latest) AS current_dpd, max(sk_dpd) AS worst_dpd
FROM statements
GROUP BY sk_id_curr
