SELECT row_id, student_id, correct_first_attempt, count(*) OVER earlier AS n_prior,
    avg(correct_first_attempt) OVER earlier AS prior_rate
FROM (SELECT DISTINCT * FROM train_log)
WHERE correct_first_attempt IN (0, 1)
    AND student_id IS NOT NULL
    AND first_transaction_time IS NOT NULL
WINDOW earlier AS (
    PARTITION BY student_id ORDER BY first_transaction_time, row_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
