-- uses: valid_extracts
WITH runs AS (
    SELECT sk_id_curr, ingest_date,
        struct_pack(target, name_contract_type, code_gender, amt_income_total, amt_credit,
            region_population_relative) AS main_values,
        extract_no - row_number() OVER (PARTITION BY sk_id_curr, main_values ORDER BY ingest_date) AS run
    FROM valid_extracts
), versions AS (
    SELECT sk_id_curr, main_values, min(ingest_date) AS valid_from, max(ingest_date) AS last_seen
    FROM runs GROUP BY sk_id_curr, main_values, run
)
SELECT sk_id_curr, row_number() OVER (PARTITION BY sk_id_curr ORDER BY valid_from)::INTEGER AS version_no,
    valid_from, (SELECT min(ingest_date) FROM application_snapshots WHERE ingest_date > last_seen) AS valid_to,
    main_values.*
FROM versions
