-- uses: latest_changes, source_columns
WITH stacked AS (
    SELECT 'application_train' AS table_name, * FROM application_train
    UNION ALL BY NAME SELECT 'bureau' AS table_name, * FROM bureau
    UNION ALL BY NAME SELECT 'bureau_balance' AS table_name, * FROM bureau_balance
    UNION ALL BY NAME SELECT 'previous_application' AS table_name, * FROM previous_application
    UNION ALL BY NAME SELECT 'installments_payments' AS table_name, * FROM installments_payments
    UNION ALL BY NAME SELECT 'credit_card_balance' AS table_name, * FROM credit_card_balance
    UNION ALL BY NAME SELECT 'pos_cash_balance' AS table_name, * FROM pos_cash_balance
), owned AS (
    SELECT table_name, sk_id_curr, sk_id_bureau, sk_id_prev, list_count([UNPACK(COLUMNS(*)::VARCHAR)]) - 1 AS filled,
        EXISTS (FROM latest_changes WHERE is_deleted AND sk_id_curr = stacked.sk_id_curr) AS is_direct
    FROM stacked
), judged AS (
    SELECT *, sk_id_curr IS NULL AND coalesce(
        (SELECT bool_and(is_direct) FROM owned WHERE sk_id_bureau = own.sk_id_bureau AND sk_id_curr IS NOT NULL),
        (SELECT bool_and(is_direct) FROM owned WHERE sk_id_prev = own.sk_id_prev AND sk_id_curr IS NOT NULL),
        false) AS is_indirect
    FROM owned AS own
)
SELECT table_name, count(*) FILTER (is_direct) AS n_direct, count(*) FILTER (is_indirect) AS n_indirect,
    count(*) FILTER (NOT is_direct AND NOT is_indirect) AS n_rows,
    coalesce(sum(filled) FILTER (NOT is_direct AND NOT is_indirect), 0)::BIGINT AS n_values
FROM (SELECT DISTINCT source_name AS table_name FROM source_columns) LEFT JOIN judged USING (table_name)
GROUP BY table_name
