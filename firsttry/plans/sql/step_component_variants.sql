WITH listed AS (
    SELECT *, list_distinct([x FOR x IN string_split(kc_default, '~~') IF x <> '']) AS components
    FROM train_log WHERE problem_name IS NOT NULL AND step_name IS NOT NULL
), variants AS (
    SELECT problem_name, step_name, array_to_string(list_sort(components), '~~') AS variant_text,
        count(*) AS n_rows, count(DISTINCT student_id) AS n_students
    FROM listed WHERE len(components) > 0 GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER step AS row_share
FROM variants
WINDOW step AS (PARTITION BY problem_name, step_name)
QUALIFY count(*) OVER step > 1
