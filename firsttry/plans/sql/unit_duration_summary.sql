WITH durations AS (
    UNPIVOT train_log ON correct_step_duration_sec, error_step_duration_sec
    INTO NAME measure VALUE seconds
)
SELECT string_split(problem_hierarchy, ',')[1] AS problem_unit, measure, count(*) AS n_values,
    avg(seconds) AS mean_sec, stddev_samp(seconds) AS std_sec, min(seconds) AS min_sec,
    quantile_cont(seconds, 0.25) AS q25_sec, quantile_cont(seconds, 0.5) AS q50_sec,
    quantile_cont(seconds, 0.75) AS q75_sec, max(seconds) AS max_sec
FROM durations
WHERE isfinite(seconds)
GROUP BY ALL
