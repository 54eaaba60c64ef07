WITH binned AS (
    SELECT row_id, string_split(problem_hierarchy, ',')[1] AS problem_unit,
        least(floor(correct_step_duration_sec), 99) AS bin
    FROM train_log WHERE correct_step_duration_sec BETWEEN 0 AND 100
)
SELECT problem_unit, start::INT AS bin_start, count(*) FILTER (bin = start) AS n_rows,
    avg((bin = start)::INT) AS density, avg((bin <= start)::INT) AS cdf
FROM binned, range(100) AS bins(start)
GROUP BY ALL
