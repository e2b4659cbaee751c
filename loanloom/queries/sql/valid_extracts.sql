-- The valid clients of each extract, numbered by its place among the extracts.
WITH survivors AS (
    SELECT *, dense_rank() OVER (ORDER BY ingest_date) AS extract_no
    FROM application_snapshots
    QUALIFY row_number() OVER (PARTITION BY ingest_date, sk_id_curr ORDER BY
        amt_credit NULLS FIRST, amt_income_total NULLS FIRST, target NULLS FIRST,
        name_contract_type NULLS FIRST, code_gender NULLS FIRST, region_population_relative NULLS FIRST) = 1
)
SELECT * FROM survivors
WHERE sk_id_curr IS NOT NULL AND amt_credit > 0 AND isfinite(amt_credit) AND target IN (0, 1)
    AND amt_income_total > 0 AND isfinite(amt_income_total)
