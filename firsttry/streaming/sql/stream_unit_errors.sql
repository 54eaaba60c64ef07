WITH pairs AS (
    SELECT *, correct_first_attempt AS label
    FROM (SELECT DISTINCT * FROM model_scores WHERE isfinite(score))
    JOIN test_log USING (row_id)
    WHERE correct_first_attempt IN (0, 1)
)
SELECT run_name, string_split(problem_hierarchy, ',')[1] AS problem_unit, count(*) AS n_pairs,
    sqrt(avg(pow(score - label, 2))) AS rmse
FROM pairs
GROUP BY ALL
