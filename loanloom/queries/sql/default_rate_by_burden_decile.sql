-- uses: valid_applications
WITH placed AS (
    SELECT target, amt_credit / amt_income_total AS burden,
        (1 + 10 * (row_number() OVER (ORDER BY burden, sk_id_curr) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM valid_applications
)
SELECT decile, count(*) AS nb_clients, min(burden) AS min_burden, max(burden) AS max_burden,
    sum(target)::BIGINT AS nb_defauts, avg(target) AS taux_defaut
FROM placed
GROUP BY decile
