WITH pairs AS (
    SELECT *, correct_first_attempt AS label
    FROM (SELECT DISTINCT * FROM model_scores WHERE isfinite(score))
    JOIN test_log USING (row_id)
    WHERE correct_first_attempt IN (0, 1)
), flagged AS (
    SELECT run_name, score, label,
        EXISTS (FROM train_log WHERE student_id IS NOT DISTINCT FROM pairs.student_id)
            AS student_seen,
        EXISTS (FROM train_log WHERE problem_name IS NOT DISTINCT FROM pairs.problem_name)
            AS problem_seen,
        EXISTS (FROM train_log WHERE step_name IS NOT DISTINCT FROM pairs.step_name)
            AS step_seen
    FROM pairs
)
SELECT run_name, student_seen, problem_seen, step_seen, count(*) AS n_pairs,
    avg(label) AS mean_label, avg(score) AS mean_score, sqrt(avg(pow(score - label, 2))) AS rmse
FROM flagged
GROUP BY ALL
