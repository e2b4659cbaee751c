-- uses: valid_applications
WITH levels AS (
    SELECT category, level, count(*) AS n, sum(target)::BIGINT AS bad, avg(target) AS rate, 1.96::DOUBLE AS z
    FROM valid_applications UNPIVOT INCLUDE NULLS (level FOR category IN (
        name_contract_type, flag_own_realty, name_income_type, name_education_type, organization_type))
    GROUP BY category, level
)
SELECT category, level, n AS nb_clients, bad AS nb_defauts, rate AS taux_defaut,
    (rate + z * z / (2 * n) - z * sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS rate_low,
    (rate + z * z / (2 * n) + z * sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS rate_high
FROM levels
