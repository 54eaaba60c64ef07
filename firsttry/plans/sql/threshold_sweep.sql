WITH pairs AS (
    SELECT *, correct_first_attempt AS label
    FROM (SELECT DISTINCT * FROM model_scores WHERE isfinite(score))
    JOIN test_log USING (row_id)
    WHERE correct_first_attempt IN (0, 1)
), answers AS (
    SELECT run_name, label, pct::INT AS threshold_pct, (score >= pct / 100)::INT AS answer
    FROM pairs, range(5, 100, 5) AS thresholds(pct)
)
SELECT run_name, threshold_pct,
    count(*) FILTER (answer = 1 AND label = 1) AS true_ones,
    count(*) FILTER (answer = 1 AND label = 0) AS false_ones,
    count(*) FILTER (answer = 0 AND label = 0) AS true_zeros,
    count(*) FILTER (answer = 0 AND label = 1) AS false_zeros,
    sqrt(avg(abs(answer - label))) AS rmse
FROM answers
GROUP BY ALL
