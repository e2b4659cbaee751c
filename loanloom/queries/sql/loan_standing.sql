-- Each loan with the latest figures that its statements state; of a restated month, the greatest.
SELECT product, sk_id_prev, max(months_balance) AS month,
    coalesce(NOT last(has_ended ORDER BY months_balance, has_ended) FILTER (has_ended IS NOT NULL), true) AS is_open,
    last(sk_id_curr ORDER BY months_balance, sk_id_curr) FILTER (sk_id_curr IS NOT NULL) AS sk_id_curr,
    last(sk_dpd ORDER BY months_balance, sk_dpd) FILTER (sk_dpd IS NOT NULL) AS dpd,
    last(rest ORDER BY months_balance, rest) FILTER (rest IS NOT NULL) AS left_to_pay,
    max(sk_dpd) AS worst_dpd
FROM (
    SELECT *, 'pos' AS product, name_contract_status = 'Ended' AS has_ended, cnt_instalment_future AS rest
    FROM pos_cash_balance
    UNION ALL BY NAME
    SELECT *, 'card' AS product, name_contract_status = 'Ended' AS has_ended, amt_balance AS rest
    FROM credit_card_balance
)
WHERE sk_id_prev IS NOT NULL AND months_balance IS NOT NULL
GROUP BY product, sk_id_prev
