WITH all_rows AS (
    SELECT *, false AS delivered FROM train_log
    UNION ALL BY NAME
    SELECT *, false AS delivered FROM test_log
    UNION ALL BY NAME
    SELECT *, true AS delivered FROM log_updates
), keyed AS (
    SELECT 'student_id' AS key_name, student_id AS key_value, delivered FROM all_rows
    UNION ALL
    SELECT 'problem_name', problem_name, delivered FROM all_rows
    UNION ALL
    SELECT 'step_name', step_name, delivered FROM all_rows
), names AS (
    SELECT key_name, key_value, bool_and(delivered) AS is_new FROM keyed GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY key_name ORDER BY is_new, key_value NULLS FIRST) - 1 AS code
FROM names
