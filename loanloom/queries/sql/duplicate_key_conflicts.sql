-- uses: valid_applications
WITH versions AS (SELECT *, count(*) AS copies FROM application_train GROUP BY ALL)
SELECT sk_id_curr, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions,
    concat_ws(',', UNPACK(
        CASE WHEN count(DISTINCT [COLUMNS(* EXCLUDE (sk_id_curr, copies))]) > 1
            THEN any_value(alias(COLUMNS(* EXCLUDE (sk_id_curr, copies)))) END)) AS differing_columns,
    bool_or(coalesce(amt_credit > 0 AND isfinite(amt_credit) AND target IN (0, 1)
        AND amt_income_total > 0 AND isfinite(amt_income_total), false))
        AND sk_id_curr NOT IN (SELECT sk_id_curr FROM valid_applications) AS is_lost
FROM versions
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
HAVING sum(copies) > 1
