-- uses: valid_applications, latest_changes
-- The valid clients once each one's latest change is applied.
SELECT sk_id_curr, 'kept' AS origin,
    target, name_contract_type, code_gender, amt_income_total, amt_credit, region_population_relative
FROM valid_applications ANTI JOIN latest_changes USING (sk_id_curr)
UNION ALL
SELECT sk_id_curr, if(sk_id_curr IN (SELECT sk_id_curr FROM valid_applications), 'updated', 'inserted'),
    target, name_contract_type, code_gender, amt_income_total, amt_credit, region_population_relative
FROM latest_changes
WHERE NOT is_deleted AND amt_credit > 0 AND isfinite(amt_credit) AND target IN (0, 1)
    AND amt_income_total > 0 AND isfinite(amt_income_total)
