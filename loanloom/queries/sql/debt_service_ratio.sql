-- uses: valid_applications, open_loans, distinct_credits
SELECT sk_id_curr, amt_annuity AS new_instalment, own_instalments, external_instalments,
    (amt_annuity + own_instalments + external_instalments) / amt_income_total AS debt_service_ratio, n_unpriced
FROM (
    SELECT *,
        (SELECT count(*) FROM open_loans WHERE sk_id_curr = client.sk_id_curr AND instalment IS NULL) AS n_unpriced,
        (SELECT coalesce(sum(instalment), 0) FROM open_loans WHERE sk_id_curr = client.sk_id_curr) AS own_instalments,
        (SELECT coalesce(sum(amt_credit_sum_debt / if(days_credit_enddate > 0, ceil(days_credit_enddate / 30), 20)), 0)
            FROM distinct_credits
            WHERE sk_id_curr = client.sk_id_curr AND credit_active = 'Active' AND amt_credit_sum_debt > 0
        ) AS external_instalments
    FROM valid_applications AS client
)
