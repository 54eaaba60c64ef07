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
), distances AS NOT MATERIALIZED (
    SELECT test.row_id, test.label, train.row_id AS neighbor, train.label AS neighbor_label,
        (test.features[1] - train.features[1]) * (test.features[1] - train.features[1])
        + (test.features[2] - train.features[2]) * (test.features[2] - train.features[2])
        + (test.features[3] - train.features[3]) * (test.features[3] - train.features[3])
        + (test.features[4] - train.features[4]) * (test.features[4] - train.features[4])
        + (test.features[5] - train.features[5]) * (test.features[5] - train.features[5])
        + (test.features[6] - train.features[6]) * (test.features[6] - train.features[6])
        + (test.features[7] - train.features[7]) * (test.features[7] - train.features[7])
        + (test.features[8] - train.features[8]) * (test.features[8] - train.features[8])
        + (test.features[9] - train.features[9]) * (test.features[9] - train.features[9])
        + (test.features[10] - train.features[10]) * (test.features[10] - train.features[10])
        + (test.features[11] - train.features[11]) * (test.features[11] - train.features[11])
        + (test.features[12] - train.features[12]) * (test.features[12] - train.features[12])
        AS squared
    FROM (FROM matrix WHERE split = 'test') AS test
    LEFT JOIN (FROM matrix WHERE split = 'train' AND label IN (0, 1)) AS train ON true
), reaches AS (
    SELECT row_id, list_max(min(squared, 5)) AS reach FROM distances GROUP BY row_id
), nearest AS (
    FROM distances JOIN reaches USING (row_id)
    WHERE coalesce(squared <= reach, true)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY squared, neighbor) <= 5
)
SELECT row_id, label, avg(neighbor_label) AS prediction, sqrt(max(squared)) AS farthest_distance
FROM nearest
GROUP BY ALL
