WITH keyed AS (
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
), tested AS (
    SELECT 'student_id' AS key_name, student_id AS key_value FROM test_log
    UNION ALL
    SELECT 'problem_name', problem_name FROM test_log
    UNION ALL
    SELECT 'step_name', step_name FROM test_log
    UNION ALL
    SELECT 'kc_default', kc_default FROM test_log
), matched AS (
    SELECT tested.key_name, n_correct
    FROM tested
    LEFT JOIN rates
        ON rates.key_name = tested.key_name
        AND rates.key_value IS NOT DISTINCT FROM tested.key_value
)
SELECT *
FROM unnest(['student_id', 'problem_name', 'step_name', 'kc_default']) AS names(key_name),
LATERAL (
    SELECT count(*) AS n_keys, count(own_rate) AS n_rated, avg(own_rate) AS fallback_rate
    FROM rates WHERE rates.key_name = names.key_name
),
LATERAL (
    SELECT count(*) FILTER (n_correct > 0) AS n_test_rated,
        count(*) FILTER (n_correct = 0) AS n_test_never_correct,
        count(*) FILTER (n_correct IS NULL) AS n_test_unseen
    FROM matched WHERE matched.key_name = names.key_name
)
