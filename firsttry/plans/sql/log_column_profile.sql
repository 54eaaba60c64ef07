WITH logs AS (
    SELECT 'train' AS split, * FROM train_log
    UNION ALL
    SELECT 'test', * FROM test_log
), texts AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
        SELECT * REPLACE (
            if(isnan(step_duration_sec), NULL, step_duration_sec + 0.0)
                AS step_duration_sec,
            if(isnan(correct_step_duration_sec), NULL, correct_step_duration_sec + 0.0)
                AS correct_step_duration_sec,
            if(isnan(error_step_duration_sec), NULL, error_step_duration_sec + 0.0)
                AS error_step_duration_sec
        )
        FROM logs
    )
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (split))))
), counts AS (
    SELECT splits.split, columns.column_name, count(cells.split) AS n_rows,
        count(cells.split) - count(cell) AS n_missing, count(DISTINCT cell) AS n_distinct
    FROM unnest(['train', 'test']) AS splits(split)
    CROSS JOIN (SELECT column_name FROM (DESCRIBE train_log)) AS columns
    LEFT JOIN cells ON cells.split = splits.split AND cells.column_name = columns.column_name
    GROUP BY ALL
)
SELECT *, min(n_distinct) OVER (PARTITION BY column_name) > 0 AS in_both_logs
FROM counts
