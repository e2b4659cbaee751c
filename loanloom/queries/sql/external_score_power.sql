-- uses: valid_applications
WITH scores AS (
    SELECT score_name, score, target
    FROM valid_applications UNPIVOT (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        sum(target) OVER rising / nullif(sum(target) OVER whole, 0)
            - sum(1 - target) OVER rising / nullif(sum(1 - target) OVER whole, 0) AS gap
    FROM scores
    WINDOW whole AS (PARTITION BY score_name), rising AS (PARTITION BY score_name ORDER BY score)
), totals AS (
    SELECT score_name, count(*) FILTER (target = 0) AS good, count(*) FILTER (target = 1) AS bad,
        sum(mid_rank) FILTER (target = 0) AS rank_sum, max(abs(gap)) AS ks
    FROM (SELECT unnest(['ext_source_1', 'ext_source_2', 'ext_source_3']) AS score_name)
    LEFT JOIN ranked USING (score_name)
    GROUP BY score_name
)
SELECT score_name, good + bad AS n_clients, bad AS n_defaults,
    (rank_sum - good * (good + 1) / 2) / nullif(good * bad, 0) AS auc, ks
FROM totals
