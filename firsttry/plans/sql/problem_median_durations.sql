WITH problems AS (
    SELECT problem_name,
        list_sort(list(correct_step_duration_sec) FILTER (isfinite(correct_step_duration_sec)))
            AS seconds
    FROM train_log WHERE problem_name IS NOT NULL GROUP BY ALL
), medians AS (
    SELECT problem_name, coalesce(len(seconds), 0) AS n_durations,
        (seconds[(len(seconds) + 1) // 2] + seconds[len(seconds) // 2 + 1]) / 2 AS median_sec
    FROM problems
)
SELECT *, row_number() OVER (ORDER BY median_sec DESC NULLS LAST, problem_name) AS place
FROM medians
