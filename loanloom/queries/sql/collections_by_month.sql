-- uses: instalment_settlement
SELECT floor(due_day / 30)::INTEGER AS due_month, count(*) AS n_instalments, sum(amt_due) AS amt_due,
    coalesce(sum(amt_due - amt_paid) FILTER (amt_paid < amt_due), 0) AS amt_short,
    coalesce(sum(amt_due) FILTER (days_late = 0), 0) / sum(amt_due) AS settled_within_0,
    coalesce(sum(amt_due) FILTER (days_late <= 30), 0) / sum(amt_due) AS settled_within_30,
    coalesce(sum(amt_due) FILTER (days_late <= 90), 0) / sum(amt_due) AS settled_within_90
FROM instalment_settlement
WHERE due_day IS NOT NULL AND amt_due > 0
GROUP BY due_month
