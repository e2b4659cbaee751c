SELECT * EXCLUDE (ingest_date), year(ingest_date)::INTEGER AS year, month(ingest_date)::INTEGER AS month,
    day(ingest_date)::INTEGER AS day
FROM application_snapshots
WHERE ingest_date = (SELECT max(ingest_date) FROM application_snapshots)
