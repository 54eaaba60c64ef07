WITH pairs AS (
    SELECT *, correct_first_attempt AS label
    FROM (SELECT DISTINCT * FROM model_scores WHERE isfinite(score))
    JOIN test_log USING (row_id)
    WHERE correct_first_attempt IN (0, 1)
), errors AS (
    SELECT run_name, count(score) AS n_pairs,
        (SELECT count(*) FROM test_log WHERE correct_first_attempt IN (0, 1)) - count(score)
            AS n_unscored,
        sqrt(avg(pow(score - label, 2))) AS rmse,
        sqrt(avg(pow((score >= 0.5)::INT - label, 2))) AS hard_rmse
    FROM (SELECT DISTINCT run_name FROM model_scores) LEFT JOIN pairs USING (run_name)
    GROUP BY run_name
)
SELECT *, if(n_pairs > 0, rank() OVER (ORDER BY round(rmse, 9) NULLS LAST), NULL)::INT AS place
FROM errors
