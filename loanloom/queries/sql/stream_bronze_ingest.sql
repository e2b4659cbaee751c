-- uses: source_columns, checked_lines
SELECT source_name, file_name, count(line_id) FILTER (reason IS NULL) AS n_rows,
    coalesce(sum(list_count(fields)) FILTER (reason IS NULL), 0)::BIGINT AS n_values, count(reason) AS n_bad
FROM (SELECT DISTINCT source_name, file_name FROM csv_lines SEMI JOIN source_columns USING (source_name))
LEFT JOIN checked_lines USING (source_name, file_name)
GROUP BY source_name, file_name
