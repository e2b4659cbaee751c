-- uses: source_columns, checked_lines
WITH headers AS (
    SELECT source_name, list(column_name ORDER BY position) AS names FROM source_columns GROUP BY source_name
)
SELECT source_name, file_name,
    bool_or(line_no = 1 AND names = list_transform(
        string_split(lower(line_text), ','), lambda name: regexp_replace(name, '^"(.*)"$', '\1'))) AS has_header,
    count(checked.line_id) - count(reason) AS n_good,
    count(*) FILTER (reason = 'shape') AS n_bad_shape, count(*) FILTER (reason = 'value') AS n_bad_value,
    min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
    count(reason) / nullif(count(checked.line_id), 0) AS bad_share
FROM csv_lines
JOIN headers USING (source_name)
LEFT JOIN (SELECT line_id, reason FROM checked_lines) AS checked USING (line_id)
GROUP BY source_name, file_name
