-- uses: dm_risque
SELECT CASE WHEN nb_credits_externes > 5 THEN '6+' WHEN nb_credits_externes > 2 THEN '3-5'
        WHEN nb_credits_externes >= 0 THEN '0-2' ELSE 'none' END AS history_band,
    nb_paiements IS NOT NULL AS has_payments, count(*) AS nb_clients, sum(amt_credit) AS total_credit,
    sum(target)::BIGINT AS nb_defauts, avg(target) AS taux_defaut,
    avg(target) / (SELECT nullif(avg(target), 0) FROM dm_risque) AS lift
FROM dm_risque
GROUP BY history_band, has_payments
