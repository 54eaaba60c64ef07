WITH feature_rows AS (
    SELECT 'train' AS split, * FROM feature_train
    UNION ALL
    SELECT 'test', * FROM feature_test
), measured AS (
    SELECT *, [problem_view, kc_count, opportunity_avg, student_rate, problem_rate, step_rate,
        kc_rate]::DOUBLE[] AS measures
    FROM feature_rows
), lengths AS (
    SELECT *, coalesce(nullif(sqrt(list_sum([x * x FOR x IN measures])), 0), 1) AS divisor
    FROM measured
    WHERE len(list_filter(measures, lambda x: isfinite(x))) = 7
)
SELECT split, row_id, correct_first_attempt,
    problem_view / divisor AS problem_view,
    kc_count / divisor AS kc_count,
    opportunity_avg / divisor AS opportunity_avg,
    student_code,
    problem_code,
    unit_code,
    section_code,
    step_code,
    student_rate / divisor AS student_rate,
    problem_rate / divisor AS problem_rate,
    step_rate / divisor AS step_rate,
    kc_rate / divisor AS kc_rate
FROM lengths
