-- uses: valid_extracts, snapshot_changes
WITH totals AS (
    SELECT ingest_date, coalesce(sum(amt_credit), 0) AS closing_credit,
        lag(closing_credit) OVER (ORDER BY ingest_date) AS opening_credit
    FROM (SELECT DISTINCT ingest_date FROM application_snapshots) LEFT JOIN valid_extracts USING (ingest_date)
    GROUP BY ingest_date
)
SELECT ingest_date, opening_credit,
    coalesce(sum(new_credit) FILTER (change_type = 'added'), 0) AS added,
    coalesce(sum(new_credit - old_credit) FILTER (new_credit > old_credit), 0) AS raised,
    coalesce(sum(old_credit - new_credit) FILTER (new_credit < old_credit), 0) AS lowered,
    coalesce(sum(old_credit) FILTER (change_type = 'removed'), 0) AS removed,
    closing_credit
FROM totals LEFT JOIN snapshot_changes USING (ingest_date)
WHERE opening_credit + closing_credit > 0
GROUP BY ingest_date, opening_credit, closing_credit
