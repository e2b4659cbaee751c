WITH statements AS (
    SELECT sk_id_curr, sk_id_prev, amt_balance AS balance, amt_credit_limit_actual AS credit_limit,
        months_balance = max(months_balance) OVER (PARTITION BY sk_id_curr, sk_id_prev) AS is_latest
    FROM credit_card_balance
    WHERE COLUMNS(['sk_id_curr', 'sk_id_prev', 'months_balance', 'amt_balance']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr, sk_id_prev, months_balance
        ORDER BY amt_balance DESC, amt_credit_limit_actual DESC NULLS LAST) = 1
)
SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS n_cards, sum(balance) FILTER (is_latest) AS current_balance,
    sum(balance) FILTER (credit_limit > 0) / sum(credit_limit) FILTER (credit_limit > 0) AS utilisation,
    max(balance / credit_limit) FILTER (credit_limit > 0) AS peak_utilisation,
    count(*) FILTER (credit_limit > 0 AND balance > credit_limit) AS n_over_limit
FROM statements
GROUP BY sk_id_curr
