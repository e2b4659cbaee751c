-- One bureau report per client and credit. Reports without a credit id are told apart by their values.
SELECT * FROM (SELECT DISTINCT * FROM bureau WHERE sk_id_curr IS NOT NULL)
QUALIFY sk_id_bureau IS NULL OR row_number() OVER (
    PARTITION BY sk_id_curr, sk_id_bureau
    ORDER BY amt_credit_sum DESC, amt_credit_sum_debt DESC, credit_active DESC, credit_type DESC, days_credit DESC,
        credit_day_overdue DESC, days_credit_enddate DESC
) = 1
