WITH singles AS (
    SELECT problem_name, any_value(entry) AS component
    FROM (SELECT problem_name, unnest(string_split(kc_default, '~~')) AS entry FROM train_log)
    WHERE entry <> ''
    GROUP BY problem_name HAVING count(DISTINCT entry) = 1
)
SELECT problem_name, component, count(*) AS n_rows,
    count(*) FILTER (correct_first_attempt = 1) / count(*) AS correct_rate
FROM train_log JOIN singles USING (problem_name)
GROUP BY ALL
