WITH logs AS (
    SELECT 'train' AS split, * FROM train_log
    UNION ALL
    SELECT 'test', * FROM test_log
), parsed AS (
    SELECT *, string_split(problem_hierarchy, ',')[1] AS problem_unit,
        string_split(problem_hierarchy, ',')[2] AS problem_section
    FROM logs
), keyed AS (
    SELECT 'student_id' AS key_name, student_id AS key_value, split FROM parsed
    UNION ALL
    SELECT 'problem_name', problem_name, split FROM parsed
    UNION ALL
    SELECT 'problem_unit', problem_unit, split FROM parsed
    UNION ALL
    SELECT 'problem_section', problem_section, split FROM parsed
    UNION ALL
    SELECT 'step_name', step_name, split FROM parsed
)
SELECT key_name, key_value,
    row_number() OVER (PARTITION BY key_name ORDER BY key_value NULLS FIRST) - 1 AS code,
    count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM keyed
GROUP BY key_name, key_value
