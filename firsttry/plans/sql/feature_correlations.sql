WITH vectors AS (
    SELECT split,
        [problem_view, kc_count, opportunity_avg, student_code, problem_code, unit_code,
            section_code, step_code, student_rate, problem_rate, step_rate, kc_rate,
            correct_first_attempt
        ]::DOUBLE[] AS x
    FROM (SELECT 'train' AS split, * FROM feature_train UNION ALL SELECT 'test', * FROM feature_test)
    WHERE correct_first_attempt IN (0, 1)
), names AS (
    SELECT unnest(range(1, 14)) AS place,
        unnest(['problem_view', 'kc_count', 'opportunity_avg', 'student_code', 'problem_code',
            'unit_code', 'section_code', 'step_code', 'student_rate', 'problem_rate', 'step_rate',
            'kc_rate', 'correct_first_attempt']) AS name
)
SELECT split, a.name AS column_a, b.name AS column_b, count(x) AS n_rows,
    if(min(x[a.place]) < max(x[a.place]) AND min(x[b.place]) < max(x[b.place]),
        corr(x[a.place], x[b.place]), NULL) AS pearson
FROM (VALUES ('train'), ('test')) AS splits(split)
CROSS JOIN (names AS a JOIN names AS b ON a.name < b.name)
LEFT JOIN (SELECT * FROM vectors WHERE len(list_filter(x, lambda v: isfinite(v))) = 13) USING (split)
GROUP BY split, a.name, b.name
