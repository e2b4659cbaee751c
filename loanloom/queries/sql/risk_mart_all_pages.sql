-- uses: dm_risque
SELECT (row_no - 1) // 100 + 1 AS page_no, *
FROM (SELECT row_number() OVER (ORDER BY sk_id_curr) AS row_no, * FROM dm_risque)
