-- uses: dm_bi
SELECT name_contract_type, sum(nb_clients)::BIGINT AS nb_clients, sum(total_credit) AS total_credit,
    avg(taux_defaut) AS taux_defaut,
    row_number() OVER (ORDER BY sum(total_credit) DESC, name_contract_type NULLS FIRST)::INTEGER
        AS sort_position
FROM dm_bi
GROUP BY name_contract_type
