WITH pairs AS (
    SELECT *, correct_first_attempt AS label
    FROM (SELECT DISTINCT * FROM model_scores WHERE isfinite(score))
    JOIN test_log USING (row_id)
    WHERE correct_first_attempt IN (0, 1)
)
SELECT run_name, least(greatest(floor(score * 10), 0), 9)::INT AS score_bin, count(*) AS n_pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY run_name) AS pair_share,
    avg(score) AS mean_score, avg(label) AS mean_label
FROM pairs
GROUP BY run_name, score_bin
