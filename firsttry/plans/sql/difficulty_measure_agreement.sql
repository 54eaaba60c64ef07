WITH problems AS (
    SELECT count(*) FILTER (correct_first_attempt = 1) / count(*) AS rate,
        list_sort(list(correct_step_duration_sec) FILTER (isfinite(correct_step_duration_sec)))
            AS seconds
    FROM train_log WHERE problem_name IS NOT NULL GROUP BY problem_name
), timed AS (
    SELECT rate, (seconds[(len(seconds) + 1) // 2] + seconds[len(seconds) // 2 + 1]) / 2 AS middle
    FROM problems WHERE len(seconds) > 0
), ranked AS (
    SELECT *,
        rank() OVER (ORDER BY rate) + count(*) OVER (PARTITION BY rate) / 2 AS rate_rank,
        rank() OVER (ORDER BY middle) + count(*) OVER (PARTITION BY middle) / 2 AS time_rank
    FROM timed
)
SELECT count(*) AS n_problems, nullif(corr(middle, rate), 'NaN') AS pearson,
    nullif(corr(time_rank, rate_rank), 'NaN') AS spearman
FROM ranked
