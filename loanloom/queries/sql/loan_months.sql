-- The worst days past due, and its bucket, of each loan in each month.
SELECT product, sk_id_prev, months_balance::BIGINT AS month, max(sk_dpd) AS dpd,
    CASE WHEN dpd <= 0 THEN 0 WHEN dpd <= 30 THEN 1 WHEN dpd <= 60 THEN 2 WHEN dpd <= 90 THEN 3 ELSE 4 END
        AS bucket
FROM (
    SELECT 'pos' AS product, sk_id_prev, months_balance, sk_dpd FROM pos_cash_balance
    UNION ALL
    SELECT 'card', sk_id_prev, months_balance, sk_dpd FROM credit_card_balance
)
WHERE sk_id_prev IS NOT NULL AND months_balance IS NOT NULL AND sk_dpd IS NOT NULL
GROUP BY product, sk_id_prev, months_balance
