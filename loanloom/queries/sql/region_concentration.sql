-- uses: valid_applications
SELECT region_population_relative, count(*) AS nb_clients, sum(amt_credit) AS total_credit,
    total_credit / (SELECT sum(amt_credit) FROM valid_applications) AS portfolio_share,
    median(amt_credit) AS median_credit,
    list_sum(list(amt_credit ORDER BY amt_credit DESC)[1:(count(*) + 9) // 10]) / total_credit AS top_tenth_share
FROM valid_applications
GROUP BY region_population_relative
