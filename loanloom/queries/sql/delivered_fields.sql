-- uses: source_columns, delivered_lines
-- One row per field of each well-shaped line, with the numeric types that it fits.
SELECT line_id, source_name, column_name, column_type, fields[position] AS field,
    regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS INTEGER) IS NOT NULL AS fits_int,
    regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS BIGINT) IS NOT NULL AS fits_bigint,
    regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false) AS fits_double
FROM delivered_lines
JOIN source_columns USING (source_name)
WHERE fields IS NOT NULL
