-- Every value of the seven sources as text, one row per row and column.
SELECT 'application_train' AS source_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'bureau' AS source_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'bureau_balance' AS source_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau_balance)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'previous_application' AS source_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM previous_application)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'installments_payments' AS source_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM installments_payments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'credit_card_balance' AS source_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM credit_card_balance)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'pos_cash_balance' AS source_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM pos_cash_balance)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
