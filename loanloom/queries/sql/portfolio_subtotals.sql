-- uses: valid_applications
SELECT CASE grouping(region_population_relative, name_contract_type)
        WHEN 0 THEN 'region_contract' WHEN 1 THEN 'region' WHEN 2 THEN 'contract' ELSE 'total' END AS grain,
    region_population_relative, name_contract_type,
    count(*) AS nb_clients, sum(amt_credit) AS total_credit, avg(amt_credit) AS avg_credit,
    sum(target)::BIGINT AS nb_defauts, avg(target) AS taux_defaut
FROM valid_applications
GROUP BY CUBE (region_population_relative, name_contract_type)
HAVING count(*) > 0
