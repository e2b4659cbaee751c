-- uses: valid_applications
SELECT region_population_relative, name_contract_type,
    count(*) AS nb_clients, sum(amt_credit) AS total_credit, avg(amt_credit) AS avg_credit,
    sum(target)::BIGINT AS nb_defauts, avg(target) AS taux_defaut
FROM valid_applications
GROUP BY ALL
