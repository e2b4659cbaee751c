-- uses: source_columns, source_cells
WITH parents(column_name, parent_table) AS (
    VALUES ('sk_id_curr', 'application_train'), ('sk_id_bureau', 'bureau'), ('sk_id_prev', 'previous_application')
), known AS (
    SELECT DISTINCT column_name, value, true AS is_known
    FROM source_cells JOIN parents USING (column_name)
    WHERE source_name = parent_table
)
SELECT source_name AS child_table, column_name AS key_column, parent_table,
    count(source_cells.column_name) AS n_rows, n_rows - count(value) AS n_null_key,
    count(value) FILTER (is_known IS NULL) AS n_orphan_rows,
    count(DISTINCT value) FILTER (is_known IS NULL) AS n_orphan_keys
FROM source_columns
JOIN parents USING (column_name)
LEFT JOIN source_cells USING (source_name, column_name)
LEFT JOIN known USING (column_name, value)
WHERE source_name <> parent_table
GROUP BY source_name, column_name, parent_table
