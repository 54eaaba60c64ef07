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
), parsed AS (
    SELECT *, string_split(problem_hierarchy, ',')[1] AS problem_unit,
        string_split(problem_hierarchy, ',')[2] AS problem_section
    FROM logs
)
SELECT split, row_id, problem_view, correct_first_attempt, opportunity_default,
    if(kc_default <> '', len(string_split(kc_default, '~~')), 0)::INT AS kc_count,
    CASE
        WHEN coalesce(opportunity_default, '') = '' THEN 0
        WHEN regexp_full_match(opportunity_default || '~~', '( *[+-]?[0-9]{1,9} *~~)+')
            THEN list_avg(try_cast(string_split(opportunity_default, '~~') AS BIGINT[]))
    END AS opportunity_avg,
    dense_rank() OVER (ORDER BY student_id NULLS FIRST) - 1 AS student_code,
    dense_rank() OVER (ORDER BY problem_name NULLS FIRST) - 1 AS problem_code,
    dense_rank() OVER (ORDER BY problem_unit NULLS FIRST) - 1 AS unit_code,
    dense_rank() OVER (ORDER BY problem_section NULLS FIRST) - 1 AS section_code,
    dense_rank() OVER (ORDER BY step_name NULLS FIRST) - 1 AS step_code,
    coalesce(
        (SELECT own_rate FROM rates
            WHERE key_name = 'student_id' AND key_value IS NOT DISTINCT FROM student_id),
        (SELECT avg(own_rate) FROM rates WHERE key_name = 'student_id')
    ) AS student_rate,
    coalesce(
        (SELECT own_rate FROM rates
            WHERE key_name = 'problem_name' AND key_value IS NOT DISTINCT FROM problem_name),
        (SELECT avg(own_rate) FROM rates WHERE key_name = 'problem_name')
    ) AS problem_rate,
    coalesce(
        (SELECT own_rate FROM rates
            WHERE key_name = 'step_name' AND key_value IS NOT DISTINCT FROM step_name),
        (SELECT avg(own_rate) FROM rates WHERE key_name = 'step_name')
    ) AS step_rate,
    coalesce(
        (SELECT own_rate FROM rates
            WHERE key_name = 'kc_default' AND key_value IS NOT DISTINCT FROM kc_default),
        (SELECT avg(own_rate) FROM rates WHERE key_name = 'kc_default')
    ) AS kc_rate
FROM parsed
