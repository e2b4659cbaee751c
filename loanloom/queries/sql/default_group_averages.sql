-- uses: dm_risque
SELECT target, ['Pas de defaut', 'Defaut'][target + 1] AS target_label, avg(amt_credit) AS credit_moyen,
    avg(amt_income_total) AS revenu_moyen, avg(nb_credits_externes) AS nb_credits_ext
FROM dm_risque
GROUP BY ALL
