-- uses: source_columns
WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+')
        THEN list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''))
    END AS fields
    FROM csv_lines
    WHERE source_name IN (SELECT source_name FROM source_columns)
), headers AS (
    SELECT source_name, file_name, line_text AS header, list_transform(fields, lambda field: lower(field)) AS titles,
        CASE WHEN list_unique(titles) = len(titles) THEN titles END AS names
    FROM lines
    WHERE line_no = 1
    QUALIFY row_number() OVER (PARTITION BY source_name, file_name ORDER BY line_id) = 1
), data_lines AS (
    SELECT source_name, names, fields, coalesce(len(fields) = len(names), false) AS lands
    FROM lines LEFT JOIN headers USING (source_name, file_name)
    WHERE line_no <> 1 AND line_text <> '' AND line_text IS DISTINCT FROM header
), cells AS (
    SELECT *, CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN TRY_CAST(field AS BIGINT) END AS whole,
        CASE WHEN regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END AS number
    FROM (SELECT source_name, unnest(names) AS column_name, unnest(fields) AS field FROM data_lines WHERE lands)
)
SELECT source_name AS table_name, column_name,
    CASE WHEN 2 * count(number) <= count(field) THEN 'string' WHEN count(whole) < count(number) THEN 'double'
        WHEN count(TRY_CAST(whole AS INTEGER)) < count(whole) THEN 'bigint' ELSE 'int' END AS data_type,
    if(data_type = 'string', count(field), count(number)) AS n_values,
    CASE data_type WHEN 'string' THEN count(DISTINCT field) WHEN 'double' THEN count(DISTINCT number)
        ELSE count(DISTINCT whole) END AS n_distinct,
    count(field) - n_values AS n_strays,
    (SELECT count(*) FROM data_lines WHERE source_name = named.source_name AND lands) AS n_rows,
    (SELECT count(*) FROM data_lines WHERE source_name = named.source_name AND NOT lands) AS n_bad
FROM (SELECT DISTINCT source_name, unnest(names) AS column_name FROM headers) AS named
LEFT JOIN cells USING (source_name, column_name)
GROUP BY source_name, column_name
