WITH steps AS (
    SELECT problem_name, step_name, list_sort(list(correct_step_duration_sec)) AS seconds
    FROM train_log
    WHERE problem_name IS NOT NULL AND step_name IS NOT NULL AND isfinite(correct_step_duration_sec)
    GROUP BY ALL
), medians AS (
    SELECT *, (seconds[(len(seconds) + 1) // 2] + seconds[len(seconds) // 2 + 1]) / 2 AS median_sec
    FROM steps
)
SELECT problem_name,
    row_number() OVER (PARTITION BY problem_name ORDER BY median_sec DESC, step_name)::INT AS place,
    step_name, len(seconds) AS n_durations, median_sec
FROM medians
QUALIFY place <= 5
