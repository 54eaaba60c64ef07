WITH logs AS (
    SELECT 'train' AS split, * FROM train_log
    UNION ALL
    SELECT 'test', * FROM test_log
), lists AS (
    SELECT *, if(kc_default <> '', string_split(kc_default, '~~'), []) AS components,
        if(opportunity_default <> '', string_split(opportunity_default, '~~'), []) AS opportunities,
        [step_duration_sec, correct_step_duration_sec, error_step_duration_sec] AS durations,
        row_number() OVER (PARTITION BY split, row_id) AS copy
    FROM logs
), checks AS (
    SELECT split, row_id,
        NOT coalesce(student_id <> '' AND problem_name <> '' AND step_name <> '', false)
            AS missing_key,
        NOT coalesce(problem_hierarchy LIKE '%,%', false) AS bad_hierarchy,
        list_bool_or([NOT regexp_full_match(x, ' *[+-]?[0-9]{1,9} *') FOR x IN opportunities])
            AS bad_opportunity,
        len(components) <> len(opportunities) AS list_mismatch,
        NOT coalesce(correct_first_attempt IN (0, 1), false) AS no_label,
        list_bool_or([x < 0 OR NOT isfinite(x) FOR x IN durations]) AS bad_duration,
        copy > 1 AS repeat
    FROM lists
), faulty AS (
    FROM checks UNPIVOT (found FOR fault IN (COLUMNS(* EXCLUDE (split, row_id)))) WHERE found
)
SELECT split, fault, count(row_id) AS n_rows, min(row_id) AS first_row_id
FROM unnest(['train', 'test']) AS splits(split)
CROSS JOIN unnest(['missing_key', 'bad_hierarchy', 'bad_opportunity', 'list_mismatch', 'no_label',
    'bad_duration', 'repeat']) AS faults(fault)
LEFT JOIN faulty USING (split, fault)
GROUP BY ALL
