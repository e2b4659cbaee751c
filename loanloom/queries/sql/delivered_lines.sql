-- uses: source_columns
-- The data lines of the seven sources, with their unquoted fields if they have the right shape.
SELECT csv_lines.*,
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS pieces,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') AND len(pieces) = n_columns
        THEN list_transform(pieces,
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''))
    END AS fields
FROM csv_lines
JOIN (SELECT source_name, count(*) AS n_columns FROM source_columns GROUP BY ALL) USING (source_name)
WHERE line_no <> 1 AND line_text <> ''
