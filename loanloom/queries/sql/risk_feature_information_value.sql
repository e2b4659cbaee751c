-- uses: risk_mart_values
WITH prepared AS (
    SELECT label, feature,
        CASE WHEN feature = 'avg_payment' THEN value::VARCHAR::DECIMAL(38, 2)::DOUBLE ELSE value END AS value
    FROM risk_mart_values WHERE feature <> 'target'
), binned AS (
    SELECT label, feature, CASE WHEN value IS NULL THEN 0 ELSE
        1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1)
            // count(value) OVER (PARTITION BY feature) END::INTEGER AS bin
    FROM prepared
), bins AS (
    SELECT feature, bin, count(*) FILTER (label = 0) AS n_good, count(*) FILTER (label = 1) AS n_bad,
        (n_good + 0.5)::DOUBLE / sum(n_good + 0.5) OVER (PARTITION BY feature) AS good,
        (n_bad + 0.5)::DOUBLE / sum(n_bad + 0.5) OVER (PARTITION BY feature) AS bad
    FROM binned GROUP BY feature, bin
)
SELECT feature, bin, n_good, n_bad, ln(good / bad) AS woe,
    sum((good - bad) * ln(good / bad)) OVER (PARTITION BY feature) AS information_value
FROM bins
