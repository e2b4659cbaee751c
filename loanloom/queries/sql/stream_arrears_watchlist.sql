-- uses: loan_standing
SELECT product, sk_id_prev, month, dpd, worst_dpd FROM loan_standing WHERE is_open AND dpd > 30
