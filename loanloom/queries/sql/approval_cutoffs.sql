-- uses: valid_applications
WITH options AS (
    SELECT DISTINCT ext_source_2 AS cutoff, count(*) OVER at_least AS n_approved,
        (sum(target) OVER at_least)::BIGINT AS n_defaults,
        count(*) OVER () AS all_clients, sum(target) OVER () AS all_defaults
    FROM valid_applications
    WHERE ext_source_2 IS NOT NULL
    WINDOW at_least AS (ORDER BY ext_source_2 DESC)
)
SELECT percent::INTEGER AS approval_percent, cutoff, n_approved, n_defaults, n_defaults / n_approved AS default_rate,
    1 - n_defaults / nullif(all_defaults, 0) AS defaults_avoided
FROM range(5, 101, 5) AS goals(percent) JOIN options ON 100 * n_approved >= percent * all_clients
QUALIFY row_number() OVER (PARTITION BY percent ORDER BY cutoff DESC) = 1
