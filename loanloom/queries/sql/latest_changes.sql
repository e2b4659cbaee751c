SELECT * FROM application_feed
WHERE sk_id_curr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY changed_at DESC, change_id DESC) = 1
