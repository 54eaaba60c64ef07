WITH attempts AS (
    SELECT DISTINCT row_id, student_id, first_transaction_time, correct_first_attempt AS label,
        unnest(string_split(kc_default, '~~')) AS component
    FROM train_log
    WHERE student_id IS NOT NULL AND correct_first_attempt IN (0, 1)
), aged AS (
    SELECT *, row_number() OVER (
        PARTITION BY student_id, component
        ORDER BY first_transaction_time DESC NULLS LAST, row_id DESC
    ) AS age
    FROM attempts WHERE component <> ''
)
SELECT student_id, component, count(*) AS n_rows, avg(label) AS correct_rate,
    avg(label) FILTER (age <= 5) AS recent_rate
FROM aged
GROUP BY ALL
