WITH offered AS (
    SELECT run_name, row_id, correct_first_attempt AS label, if(isnan(score), NULL, score) AS score
    FROM test_log
    CROSS JOIN (SELECT DISTINCT run_name FROM model_scores)
    LEFT JOIN (SELECT DISTINCT * FROM model_scores) USING (run_name, row_id)
)
SELECT run_name, row_id,
    CASE WHEN label IS NOT NULL THEN 'known' WHEN score IS NULL THEN 'missing' ELSE 'predicted' END
        AS origin,
    coalesce(label, score) AS filled, (filled >= 0.5)::INT AS correct_first_attempt
FROM offered
