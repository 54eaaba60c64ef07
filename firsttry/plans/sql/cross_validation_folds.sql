WITH feature_rows AS (
    SELECT 'train' AS split, * FROM feature_train
    UNION ALL
    SELECT 'test', * FROM feature_test
), vectors AS (
    SELECT split, row_id, correct_first_attempt AS label,
        [problem_view, kc_count, opportunity_avg, student_code, problem_code, unit_code,
            section_code, step_code, student_rate, problem_rate, step_rate, kc_rate
        ]::DOUBLE[] AS features
    FROM feature_rows
), matrix AS (
    SELECT * FROM vectors WHERE len(list_filter(features, lambda x: isfinite(x))) = 12
)
SELECT row_id, label, (ntile(5) OVER (ORDER BY row_id) - 1)::INT AS fold,
    (ntile(5) OVER (PARTITION BY label ORDER BY row_id) - 1)::INT AS stratified_fold
FROM matrix
WHERE split = 'train' AND label IN (0, 1)
