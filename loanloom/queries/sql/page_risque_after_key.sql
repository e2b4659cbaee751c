-- uses: dm_risque
SELECT * FROM dm_risque WHERE sk_id_curr > 100100 ORDER BY sk_id_curr LIMIT 100
