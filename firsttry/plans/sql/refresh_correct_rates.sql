WITH newest AS (
    SELECT * EXCLUDE (received_at) FROM log_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY delivery_id DESC) = 1
), merged AS (
    SELECT DISTINCT *, 'kept' AS origin FROM train_log ANTI JOIN newest USING (row_id)
    UNION ALL BY NAME
    SELECT *, if(row_id IN (SELECT row_id FROM train_log), 'replaced', 'added') AS origin
    FROM newest
), keyed AS (
    SELECT 'student_id' AS key_name, student_id AS key_value, correct_first_attempt FROM merged
    UNION ALL
    SELECT 'problem_name', problem_name, correct_first_attempt FROM merged
    UNION ALL
    SELECT 'step_name', step_name, correct_first_attempt FROM merged
    UNION ALL
    SELECT 'kc_default', kc_default, correct_first_attempt FROM merged
    WHERE kc_default IS NOT NULL
), counts AS (
    SELECT key_name, key_value, count(*) AS n_rows,
        count(*) FILTER (correct_first_attempt = 1) AS n_correct
    FROM keyed GROUP BY ALL
), rates AS (
    SELECT *, nullif(n_correct, 0) / n_rows AS own_rate,
        avg(nullif(n_correct, 0) / n_rows) OVER (PARTITION BY key_name) AS fallback_rate
    FROM counts
), exported AS (
    SELECT 'student_id' AS key_name, student_id AS key_value, row_id FROM train_log
    UNION ALL
    SELECT 'problem_name', problem_name, row_id FROM train_log
    UNION ALL
    SELECT 'step_name', step_name, row_id FROM train_log
    UNION ALL
    SELECT 'kc_default', kc_default, row_id FROM train_log
    WHERE kc_default IS NOT NULL
)
SELECT key_name, key_value,
    (SELECT count(DISTINCT row_id) FROM exported
        WHERE exported.key_name = rates.key_name
            AND exported.key_value IS NOT DISTINCT FROM rates.key_value) AS n_rows_before,
    n_rows, n_correct, coalesce(own_rate, fallback_rate) AS rate
FROM rates
