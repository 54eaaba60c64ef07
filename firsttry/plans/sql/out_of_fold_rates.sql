WITH folded AS (
    SELECT *, ((row_number() OVER (ORDER BY row_id) - 1) % 5)::INT AS fold
    FROM (SELECT DISTINCT * FROM train_log)
), keyed AS (
    FROM folded
    UNPIVOT INCLUDE NULLS (
        key_value FOR key_name IN (student_id, problem_name, step_name, kc_default)
    )
), rates AS (
    SELECT key_name, key_value, held_out,
        nullif(count(*) FILTER (correct_first_attempt = 1), 0) / count(*) AS own_rate
    FROM keyed JOIN range(5) AS folds(held_out) ON held_out <> fold
    WHERE key_name <> 'kc_default' OR key_value IS NOT NULL
    GROUP BY ALL
)
SELECT row_id, fold, correct_first_attempt,
    coalesce(
        (SELECT own_rate FROM rates WHERE key_name = 'student_id' AND held_out = fold
            AND key_value IS NOT DISTINCT FROM student_id),
        (SELECT avg(own_rate) FROM rates WHERE key_name = 'student_id' AND held_out = fold)
    ) AS student_rate,
    coalesce(
        (SELECT own_rate FROM rates WHERE key_name = 'problem_name' AND held_out = fold
            AND key_value IS NOT DISTINCT FROM problem_name),
        (SELECT avg(own_rate) FROM rates WHERE key_name = 'problem_name' AND held_out = fold)
    ) AS problem_rate,
    coalesce(
        (SELECT own_rate FROM rates WHERE key_name = 'step_name' AND held_out = fold
            AND key_value IS NOT DISTINCT FROM step_name),
        (SELECT avg(own_rate) FROM rates WHERE key_name = 'step_name' AND held_out = fold)
    ) AS step_rate,
    coalesce(
        (SELECT own_rate FROM rates WHERE key_name = 'kc_default' AND held_out = fold
            AND key_value IS NOT DISTINCT FROM kc_default),
        (SELECT avg(own_rate) FROM rates WHERE key_name = 'kc_default' AND held_out = fold)
    ) AS kc_rate
FROM folded
