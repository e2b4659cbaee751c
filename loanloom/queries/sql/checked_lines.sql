-- uses: delivered_lines, delivered_fields
SELECT *,
    CASE
        WHEN fields IS NULL THEN 'shape'
        WHEN line_id IN (
            SELECT line_id FROM delivered_fields
            WHERE field IS NOT NULL AND NOT CASE column_type
                WHEN 'INTEGER' THEN fits_int WHEN 'BIGINT' THEN fits_bigint WHEN 'DOUBLE' THEN fits_double
                ELSE true END) THEN 'value'
    END AS reason
FROM delivered_lines
