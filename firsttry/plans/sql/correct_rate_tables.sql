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
)
SELECT key_name, key_value, n_rows, n_correct, coalesce(own_rate, fallback_rate) AS rate,
    n_correct = 0 AS is_fallback
FROM rates
