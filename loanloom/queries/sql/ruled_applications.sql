-- Every application row with the first rule that drops it, or null.
SELECT *,
    CASE
        WHEN sk_id_curr IS NULL THEN 1
        WHEN row_number() OVER (PARTITION BY sk_id_curr ORDER BY
            amt_credit NULLS FIRST, amt_income_total NULLS FIRST, target NULLS FIRST,
            name_contract_type NULLS FIRST, code_gender NULLS FIRST, flag_own_realty NULLS FIRST,
            cnt_children NULLS FIRST, amt_annuity NULLS FIRST, amt_goods_price NULLS FIRST,
            name_income_type NULLS FIRST, name_education_type NULLS FIRST,
            region_population_relative NULLS FIRST, days_birth NULLS FIRST, days_employed NULLS FIRST,
            organization_type NULLS FIRST, ext_source_1 NULLS FIRST, ext_source_2 NULLS FIRST,
            ext_source_3 NULLS FIRST) > 1 THEN 2
        WHEN (amt_credit > 0 AND isfinite(amt_credit)) IS NOT TRUE THEN 3
        WHEN (target IN (0, 1)) IS NOT TRUE THEN 4
        WHEN (amt_income_total > 0 AND isfinite(amt_income_total)) IS NOT TRUE THEN 5
    END AS rule_no
FROM application_train
