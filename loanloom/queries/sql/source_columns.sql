-- The name, type and position of every column of the seven sources.
SELECT 'application_train' AS source_name, column_name, column_type, row_number() OVER () AS position
FROM (DESCRIBE application_train)
UNION ALL
SELECT 'bureau' AS source_name, column_name, column_type, row_number() OVER () AS position
FROM (DESCRIBE bureau)
UNION ALL
SELECT 'bureau_balance' AS source_name, column_name, column_type, row_number() OVER () AS position
FROM (DESCRIBE bureau_balance)
UNION ALL
SELECT 'previous_application' AS source_name, column_name, column_type, row_number() OVER () AS position
FROM (DESCRIBE previous_application)
UNION ALL
SELECT 'installments_payments' AS source_name, column_name, column_type, row_number() OVER () AS position
FROM (DESCRIBE installments_payments)
UNION ALL
SELECT 'credit_card_balance' AS source_name, column_name, column_type, row_number() OVER () AS position
FROM (DESCRIBE credit_card_balance)
UNION ALL
SELECT 'pos_cash_balance' AS source_name, column_name, column_type, row_number() OVER () AS position
FROM (DESCRIBE pos_cash_balance)
