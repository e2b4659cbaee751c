-- uses: valid_extracts
WITH samples AS (
    SELECT ingest_date, feature, list(value ORDER BY value) AS sorted, count(*) AS nb_clients
    FROM valid_extracts UNPIVOT (value FOR feature IN (amt_credit, amt_income_total))
    GROUP BY ALL
), baseline AS (
    SELECT feature, ingest_date AS first_date,
        [sorted[(k * nb_clients + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM samples WHERE ingest_date = (SELECT min(ingest_date) FROM samples)
), shares AS (
    SELECT ingest_date, first_date, feature, nb_clients, bin,
        (len([1 FOR value IN sorted IF len([1 FOR cut IN cuts IF cut < value]) = bin]) + 0.5::DOUBLE)
            / (nb_clients + 5) AS share
    FROM samples JOIN baseline USING (feature), range(10) AS bins(bin)
)
SELECT later.ingest_date, feature, later.nb_clients,
    sum((later.share - earliest.share) * ln(later.share / earliest.share)) AS psi
FROM shares AS later JOIN shares AS earliest USING (feature, bin)
WHERE earliest.ingest_date = earliest.first_date AND later.ingest_date > later.first_date
GROUP BY ALL
