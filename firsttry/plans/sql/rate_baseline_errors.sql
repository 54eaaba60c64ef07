WITH logs AS (
    SELECT 'train' AS split, * FROM train_log
    UNION ALL
    SELECT 'test', * FROM test_log
), keyed AS (
    SELECT 'student_id' AS key_name, student_id AS key_value, correct_first_attempt FROM train_log
    UNION ALL
    SELECT 'problem_name', problem_name, correct_first_attempt FROM train_log
    UNION ALL
    SELECT 'step_name', step_name, correct_first_attempt FROM train_log
    UNION ALL
    SELECT 'kc_default', kc_default, correct_first_attempt FROM train_log
    WHERE kc_default IS NOT NULL
), counts AS (
    SELECT key_name, key_value, count(*) AS n_rows,
        count(*) FILTER (correct_first_attempt = 1) AS n_correct
    FROM keyed GROUP BY ALL
), rates AS (
    SELECT *, nullif(n_correct, 0) / n_rows AS own_rate,
        avg(nullif(n_correct, 0) / n_rows) OVER (PARTITION BY key_name) AS fallback_rate
    FROM counts
), scored AS (
    SELECT key_name, split, correct_first_attempt AS label,
        CASE key_name
            WHEN 'student_id' THEN student_id
            WHEN 'problem_name' THEN problem_name
            WHEN 'step_name' THEN step_name
            ELSE kc_default
        END AS key_value
    FROM unnest(['student_id', 'problem_name', 'step_name', 'kc_default']) AS names(key_name)
    CROSS JOIN unnest(['train', 'test']) AS splits(split)
    LEFT JOIN (FROM logs WHERE correct_first_attempt IN (0, 1)) USING (split)
)
SELECT scored.key_name, split, count(label) AS n_labelled,
    sqrt(avg(pow(coalesce(own_rate, mean_rate) - label, 2))) AS rmse
FROM scored
LEFT JOIN (SELECT key_name, avg(own_rate) AS mean_rate FROM rates GROUP BY ALL) USING (key_name)
LEFT JOIN rates
    ON rates.key_name = scored.key_name AND rates.key_value IS NOT DISTINCT FROM scored.key_value
GROUP BY ALL
