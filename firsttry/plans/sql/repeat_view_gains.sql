WITH views AS (
    SELECT student_id, problem_name, step_name, problem_view::BIGINT AS view_no,
        arg_min(correct_first_attempt, row_id) AS label
    FROM train_log WHERE correct_first_attempt IN (0, 1) GROUP BY ALL
)
SELECT problem_name, count(*) AS n_pairs,
    count(*) FILTER (earlier.label < later.label) AS n_improved,
    count(*) FILTER (earlier.label > later.label) AS n_worsened,
    avg(earlier.label) AS rate_before, avg(later.label) AS rate_after
FROM views AS earlier
JOIN views AS later USING (student_id, problem_name, step_name)
WHERE later.view_no = earlier.view_no + 1
GROUP BY ALL
