-- uses: dm_marketing
SELECT name_contract_type, code_gender, count(*) AS nb_clients,
    avg(amt_credit) AS credit_moyen, avg(amt_income_total) AS revenu_moyen
FROM dm_marketing
GROUP BY ALL
