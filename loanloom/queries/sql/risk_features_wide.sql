-- uses: dm_risque, bureau_exposure, bureau_arrears_history, previous_application_summary
-- uses: payment_behaviour, card_usage, pos_loan_standing
SELECT dm_risque.*, n_active, debt_to_income, n_late_months, worst_level, n_requests, refusal_rate,
    late_share, max_delay, current_balance, utilisation, instalments_left, worst_dpd
FROM dm_risque
LEFT JOIN bureau_exposure USING (sk_id_curr)
LEFT JOIN bureau_arrears_history USING (sk_id_curr)
LEFT JOIN previous_application_summary USING (sk_id_curr)
LEFT JOIN payment_behaviour USING (sk_id_curr)
LEFT JOIN card_usage USING (sk_id_curr)
LEFT JOIN pos_loan_standing USING (sk_id_curr)
