-- uses: dm_risque
SELECT target, ['Pas de defaut', 'Defaut'][target + 1] AS target_label, count(*) AS nb_clients
FROM dm_risque
GROUP BY ALL
