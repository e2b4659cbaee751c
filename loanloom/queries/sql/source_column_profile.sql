-- uses: source_columns, source_cells
WITH cells AS (
    SELECT source_name, column_name, source_cells.column_name IS NOT NULL AS is_row, value,
        CASE WHEN column_type <> 'VARCHAR' THEN value::DOUBLE END AS number,
        value IS NOT NULL AND coalesce(isfinite(number), true) AS is_present,
        if(column_type = 'DOUBLE' AND number = 0, '0', value) AS identity
    FROM source_columns LEFT JOIN source_cells USING (source_name, column_name)
)
SELECT source_name AS table_name, column_name, count(*) FILTER (is_row) AS n_rows,
    count(*) FILTER (is_row AND NOT is_present) AS n_missing,
    count(DISTINCT identity) FILTER (is_present) AS n_distinct,
    min(number) FILTER (is_present) AS min_value, max(number) FILTER (is_present) AS max_value
FROM cells
GROUP BY source_name, column_name
