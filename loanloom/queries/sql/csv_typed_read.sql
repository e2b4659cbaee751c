-- uses: checked_lines
SELECT line_id, fields[1]::BIGINT AS sk_id_prev, fields[2]::BIGINT AS sk_id_curr,
    fields[3] AS name_contract_type, fields[4]::DOUBLE AS amt_annuity, fields[5]::DOUBLE AS amt_application,
    fields[6]::DOUBLE AS amt_credit, fields[7] AS name_cash_loan_purpose, fields[8] AS name_contract_status,
    fields[9]::INTEGER AS days_decision, fields[10] AS channel_type, fields[11]::INTEGER AS cnt_payment
FROM checked_lines
WHERE source_name = 'previous_application' AND reason IS NULL
