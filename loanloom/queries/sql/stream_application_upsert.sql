-- uses: latest_changes
SELECT sk_id_curr, change_id, changed_at,
    target, name_contract_type, code_gender, amt_income_total, amt_credit, region_population_relative
FROM latest_changes
WHERE NOT is_deleted
