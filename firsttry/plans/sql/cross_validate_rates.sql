WITH folded AS (
    SELECT *, ntile(5) OVER (ORDER BY row_id) - 1 AS fold
    FROM (SELECT DISTINCT * FROM train_log WHERE correct_first_attempt IN (0, 1))
), keyed AS (
    SELECT key_name, fold, correct_first_attempt AS label,
        CASE key_name
            WHEN 'student_id' THEN student_id
            WHEN 'problem_name' THEN problem_name
            WHEN 'step_name' THEN step_name
            ELSE kc_default
        END AS key_value
    FROM unnest(['student_id', 'problem_name', 'step_name', 'kc_default']) AS names(key_name)
    CROSS JOIN range(5) AS folds(fold)
    LEFT JOIN folded USING (fold)
), rates AS (
    SELECT key_name, key_value, held_out AS fold, nullif(avg(label), 0) AS own_rate
    FROM keyed JOIN range(5) AS folds(held_out) ON held_out <> keyed.fold
    WHERE key_name <> 'kc_default' OR key_value IS NOT NULL
    GROUP BY key_name, key_value, held_out
), fallbacks AS (
    SELECT key_name, fold, avg(own_rate) AS mean_rate FROM rates GROUP BY ALL
)
SELECT keyed.key_name, keyed.fold::INT AS fold, count(label) AS n_rows,
    count(label) FILTER (own_rate IS NULL) AS n_fallback,
    sqrt(avg(pow(coalesce(own_rate, mean_rate) - label, 2))) AS rmse
FROM keyed
LEFT JOIN fallbacks USING (key_name, fold)
LEFT JOIN rates
    ON rates.key_name = keyed.key_name AND rates.fold = keyed.fold
    AND rates.key_value IS NOT DISTINCT FROM keyed.key_value
GROUP BY keyed.key_name, keyed.fold
