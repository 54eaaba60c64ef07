WITH pairs AS (
    SELECT run_name, correct_first_attempt AS label,
        rank() OVER (PARTITION BY run_name ORDER BY score)
            + (count(*) OVER (PARTITION BY run_name, score) - 1) / 2 AS mean_rank
    FROM (SELECT DISTINCT * FROM model_scores WHERE isfinite(score))
    JOIN test_log USING (row_id)
    WHERE correct_first_attempt IN (0, 1)
)
SELECT run_name, count(*) FILTER (label = 1) AS n_correct, count(*) FILTER (label = 0) AS n_wrong,
    (sum(mean_rank * label) - n_correct * (n_correct + 1) / 2) / nullif(n_correct * n_wrong, 0)
        AS auc
FROM pairs
GROUP BY run_name
