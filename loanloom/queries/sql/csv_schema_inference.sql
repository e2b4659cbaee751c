-- uses: source_columns, delivered_fields
WITH headers AS (
    SELECT line_id FROM delivered_fields GROUP BY line_id HAVING bool_and(field IS NOT DISTINCT FROM column_name)
), filled AS (
    SELECT * FROM delivered_fields ANTI JOIN headers USING (line_id) WHERE field IS NOT NULL
), counts AS (
    SELECT source_name, column_name, count(field) AS n_filled,
        [count(*) FILTER (fits_int), count(*) FILTER (fits_bigint), count(*) FILTER (fits_double), n_filled]
            AS fitting
    FROM source_columns LEFT JOIN filled USING (source_name, column_name)
    GROUP BY source_name, column_name
), chosen AS (
    SELECT *, ['int', 'bigint', 'double', 'string'] AS types,
        if(n_filled = 0, 4, list_position(fitting, n_filled)) AS strict,
        if(n_filled = 0, 4, list_position([100 * n >= 99 * n_filled FOR n IN fitting], true)) AS likely
    FROM counts
)
SELECT source_name, column_name, n_filled, types[strict] AS strict_type, types[likely] AS likely_type,
    n_filled - fitting[likely] AS n_misfits
FROM chosen
