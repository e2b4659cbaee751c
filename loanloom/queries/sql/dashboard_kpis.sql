-- uses: dm_risque
SELECT count(*) AS total, sum(target)::BIGINT AS defauts,
    TRY_CAST(trunc(avg(amt_credit)) AS BIGINT) AS avg_credit,
    TRY_CAST(trunc(avg(amt_income_total)) AS BIGINT) AS avg_income
FROM dm_risque
