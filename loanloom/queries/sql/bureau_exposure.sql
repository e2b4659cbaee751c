-- uses: valid_applications
SELECT sk_id_curr, count(*) FILTER (credit_active = 'Active') AS n_active,
    coalesce(sum(amt_credit_sum) FILTER (credit_active = 'Active'), 0) AS active_credit,
    coalesce(sum(amt_credit_sum_debt) FILTER (credit_active = 'Active'), 0) AS active_debt,
    active_debt / amt_income_total AS debt_to_income,
    max(credit_day_overdue) AS max_days_overdue, max(days_credit) AS last_credit_day
FROM valid_applications LEFT JOIN bureau USING (sk_id_curr)
GROUP BY sk_id_curr, amt_income_total
