WITH feature_rows AS (
    SELECT 'train' AS split, * FROM feature_train
    UNION ALL
    SELECT 'test', * FROM feature_test
), numbers AS (
    SELECT split,
        COLUMNS(* EXCLUDE (split, row_id, correct_first_attempt, opportunity_default))::DOUBLE
    FROM feature_rows
), cells AS (
    SELECT *, (split = 'train')::INT AS train, (split = 'test')::INT AS test
    FROM numbers UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (split))))
    WHERE isfinite(x)
), gaps AS (
    SELECT *,
        sum(train) OVER up_to / nullif(sum(train) OVER whole, 0)
            - sum(test) OVER up_to / nullif(sum(test) OVER whole, 0) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(*) FILTER (train = 1) AS n_train, count(*) FILTER (test = 1) AS n_test,
    avg(x) FILTER (train = 1) AS train_mean, avg(x) FILTER (test = 1) AS test_mean,
    max(abs(gap)) AS distance
FROM (SELECT column_name AS feature FROM (DESCRIBE feature_train))
LEFT JOIN gaps USING (feature)
WHERE feature NOT IN ('row_id', 'correct_first_attempt', 'opportunity_default')
GROUP BY feature
