-- uses: dm_marketing
SELECT row_number() OVER (ORDER BY sk_id_curr) AS row_no, * FROM dm_marketing QUALIFY row_no <= 100
