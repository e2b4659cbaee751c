-- uses: dm_marketing
SELECT sk_id_curr, amt_credit, amt_income_total,
    (SELECT count(DISTINCT sk_id_prev) FROM previous_application WHERE sk_id_curr = dm_marketing.sk_id_curr)
        AS n_requests,
    CASE
        WHEN sk_id_curr IN (
            SELECT sk_id_curr FROM previous_application WHERE name_contract_status = 'Approved'
            UNION SELECT sk_id_curr FROM installments_payments
            UNION SELECT sk_id_curr FROM credit_card_balance
            UNION SELECT sk_id_curr FROM pos_cash_balance) THEN 'borrower'
        WHEN sk_id_curr IN (SELECT sk_id_curr FROM previous_application) THEN 'applicant'
        ELSE 'new'
    END AS relationship
FROM dm_marketing
