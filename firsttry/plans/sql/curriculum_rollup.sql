WITH parsed AS (
    SELECT *, string_split(problem_hierarchy, ',')[1] AS problem_unit,
        string_split(problem_hierarchy, ',')[2] AS problem_section
    FROM train_log
)
SELECT (3 - bit_count(grouping(problem_unit, problem_section, problem_name)))::INT AS depth,
    problem_unit, problem_section, problem_name, count(*) AS n_rows,
    count(DISTINCT student_id) AS n_students,
    count(*) FILTER (correct_first_attempt = 1) / nullif(count(*), 0) AS correct_rate,
    median(correct_step_duration_sec) FILTER (isfinite(correct_step_duration_sec)) AS median_sec
FROM parsed
GROUP BY ROLLUP (problem_unit, problem_section, problem_name)
