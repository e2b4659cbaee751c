WITH loans AS (
    SELECT max(cnt_instalment) AS term,
        max(months_balance::BIGINT + cnt_instalment_future) FILTER (cnt_instalment_future > 0) AS planned_end,
        min(months_balance) FILTER (name_contract_status = 'Ended') AS real_end
    FROM pos_cash_balance
    WHERE sk_id_prev IS NOT NULL AND months_balance IS NOT NULL
    GROUP BY sk_id_prev
)
SELECT term, count(*) AS n_loans, count(planned_end - real_end) AS n_ended,
    count(*) FILTER (real_end < planned_end) AS n_early, n_early / nullif(n_ended, 0) AS early_share,
    avg(planned_end - real_end) FILTER (real_end < planned_end) AS avg_months_saved
FROM loans
GROUP BY term
