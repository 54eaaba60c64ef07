WITH deliveries AS (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(first_transaction_time) > 86400e6 AS is_late
    FROM log_updates WHERE problem_name IS NOT NULL AND first_transaction_time IS NOT NULL
)
SELECT problem_name, make_timestamp(epoch_us(first_transaction_time))::DATE AS attempt_day,
    count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late,
    avg(if(correct_first_attempt = 1, 1, 0)) FILTER (NOT is_late) AS correct_rate
FROM deliveries
GROUP BY ALL
