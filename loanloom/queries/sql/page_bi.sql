-- uses: dm_bi
SELECT row_number() OVER (ORDER BY region_population_relative NULLS FIRST, name_contract_type NULLS FIRST)
    AS row_no, *
FROM dm_bi
QUALIFY row_no <= 100
