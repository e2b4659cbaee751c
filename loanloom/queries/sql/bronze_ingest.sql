-- uses: load_source_database
SELECT table_name, 2026 AS year, 1 AS month, 5 AS day, n_rows, n_values, n_keys, n_bad
FROM load_source_database
WHERE table_name <> 'application_train'
UNION ALL
SELECT 'application_train', 2026, 1, 5, count(*), list_sum([UNPACK(count(COLUMNS(*)))])::BIGINT,
    count(DISTINCT sk_id_curr), 0
FROM application_train
