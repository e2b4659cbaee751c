-- uses: valid_extracts
WITH dates AS (
    SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_date,
        row_number() OVER (ORDER BY ingest_date) AS extract_no
    FROM (SELECT DISTINCT ingest_date FROM application_snapshots)
)
SELECT dates.ingest_date, coalesce(later.sk_id_curr, earlier.sk_id_curr) AS sk_id_curr, previous_date,
    CASE WHEN earlier.sk_id_curr IS NULL THEN 'added' WHEN later.sk_id_curr IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    earlier.amt_credit AS old_credit, later.amt_credit AS new_credit,
    earlier.target AS old_target, later.target AS new_target
FROM valid_extracts AS earlier
FULL JOIN valid_extracts AS later
    ON later.sk_id_curr = earlier.sk_id_curr AND later.extract_no = earlier.extract_no + 1
JOIN dates ON dates.extract_no = coalesce(later.extract_no, earlier.extract_no + 1)
WHERE previous_date IS NOT NULL AND (
    later.target IS DISTINCT FROM earlier.target
    OR later.name_contract_type IS DISTINCT FROM earlier.name_contract_type
    OR later.code_gender IS DISTINCT FROM earlier.code_gender
    OR later.amt_income_total IS DISTINCT FROM earlier.amt_income_total
    OR later.amt_credit IS DISTINCT FROM earlier.amt_credit
    OR later.region_population_relative IS DISTINCT FROM earlier.region_population_relative)
