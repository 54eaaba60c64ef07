WITH listed AS (
    SELECT correct_first_attempt AS label, unnest(string_split(kc_default, '~~')) AS component,
        unnest(string_split(opportunity_default, '~~')) AS entry
    FROM train_log
    WHERE correct_first_attempt IN (0, 1)
        AND len(string_split(kc_default, '~~')) = len(string_split(opportunity_default, '~~'))
), pairs AS (
    SELECT label, component, try_cast(entry AS INT) AS opportunity
    FROM listed
    WHERE component <> '' AND regexp_full_match(entry, ' *[+-]?[0-9]{1,9} *') AND opportunity > 0
)
SELECT component, opportunity, count(*) AS n_pairs, avg(label) AS correct_rate,
    sum(sum(label)) OVER so_far / sum(count(*)) OVER so_far AS running_rate
FROM pairs
GROUP BY component, opportunity
WINDOW so_far AS (PARTITION BY component ORDER BY opportunity)
