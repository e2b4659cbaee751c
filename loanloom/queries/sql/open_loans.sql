-- uses: loan_standing
-- The open loans, less those that are known to be paid off and are not behind.
SELECT product, sk_id_prev, sk_id_curr, coalesce(loan.dpd, 0) AS dpd,
    CASE WHEN product = 'card' THEN 20 WHEN left_to_pay > 0 THEN left_to_pay WHEN loan.dpd > 0 THEN ceil(loan.dpd / 30)
    END::INTEGER AS months_left,
    CASE WHEN product = 'card' THEN if(left_to_pay < 0, 0, left_to_pay) / 20
        ELSE (SELECT max(amt_annuity) FROM previous_application WHERE sk_id_prev = loan.sk_id_prev AND amt_annuity > 0)
    END AS instalment
FROM loan_standing AS loan
WHERE is_open AND (coalesce(left_to_pay, 1) > 0 OR loan.dpd > 0)
