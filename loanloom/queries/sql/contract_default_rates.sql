-- uses: dm_bi
SELECT name_contract_type, avg(taux_defaut) AS taux_defaut, sum(nb_defauts)::BIGINT AS nb_defauts,
    sum(nb_clients)::BIGINT AS nb_clients, sum(nb_defauts) / sum(nb_clients) AS taux_defaut_pondere
FROM dm_bi
GROUP BY ALL
