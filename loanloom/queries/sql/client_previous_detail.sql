-- uses: valid_applications
SELECT client.*, request.* EXCLUDE (sk_id_curr) RENAME (
    name_contract_type AS prev_name_contract_type, amt_annuity AS prev_amt_annuity,
    amt_credit AS prev_amt_credit)
FROM valid_applications AS client
LEFT JOIN previous_application AS request ON request.sk_id_curr = client.sk_id_curr
