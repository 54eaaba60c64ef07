SELECT * REPLACE (
    nullif(student_id, '') AS student_id,
    nullif(problem_hierarchy, '') AS problem_hierarchy,
    nullif(problem_name, '') AS problem_name,
    nullif(step_name, '') AS step_name,
    nullif(kc_default, '') AS kc_default,
    nullif(opportunity_default, '') AS opportunity_default
)
FROM train_log
