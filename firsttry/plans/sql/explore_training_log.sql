WITH durations AS (
    SELECT problem_name, correct_step_duration_sec AS x
    FROM train_log WHERE isfinite(correct_step_duration_sec)
), medians AS (
    SELECT problem_name,
        (seconds[(len(seconds) + 1) // 2] + seconds[len(seconds) // 2 + 1]) / 2 AS x
    FROM (SELECT problem_name, list_sort(list(x)) AS seconds FROM durations GROUP BY ALL)
    WHERE problem_name IS NOT NULL
), shares AS (
    SELECT bin, count(x) / nullif(sum(count(x)) OVER (), 0) AS share
    FROM range(100) AS bins(bin)
    LEFT JOIN (FROM durations WHERE x BETWEEN 0 AND 100) ON bin = least(floor(x), 99)
    GROUP BY bin
)
SELECT 'count' AS topic, unnest(['rows', 'students', 'problems']) AS item,
    unnest([count(*), count(DISTINCT student_id), count(DISTINCT problem_name)])::DOUBLE AS amount
FROM train_log
UNION ALL
SELECT 'duration', unnest(['count', 'mean', 'std', 'min', 'q25', 'q50', 'q75', 'max']),
    unnest([count(x), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25), median(x),
        quantile_cont(x, 0.75), max(x)])
FROM durations
UNION ALL
SELECT 'density', bin::VARCHAR, share FROM shares
UNION ALL
SELECT 'cdf', bin::VARCHAR, sum(share) OVER (ORDER BY bin) FROM shares
UNION ALL
(SELECT 'slowest', problem_name, x FROM medians ORDER BY x DESC, problem_name LIMIT 5)
UNION ALL
(SELECT 'fastest', problem_name, x FROM medians ORDER BY x, problem_name DESC LIMIT 5)
UNION ALL
SELECT 'median_density', bin::VARCHAR, count(x) / nullif(sum(count(x)) OVER (), 0) * 15 / 25
FROM range(15) AS bins(bin)
LEFT JOIN (FROM medians WHERE x BETWEEN 0 AND 25) ON bin = least(floor(x * 15 / 25), 14)
GROUP BY bin
