WITH students AS (
    SELECT student_id, count(*) AS n_rows, count(*) FILTER (correct_first_attempt = 1) AS n_correct,
        nullif(n_correct, 0) / n_rows AS own_rate, max(first_transaction_time) AS last_attempt
    FROM train_log GROUP BY student_id
)
SELECT student_id, n_rows, n_correct, coalesce(own_rate, avg(own_rate) OVER ()) AS rate,
    last_attempt
FROM students
