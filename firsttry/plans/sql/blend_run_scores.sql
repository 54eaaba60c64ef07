SELECT row_id, count(score) AS n_runs, avg(score) AS mean_score,
    avg((score >= 0.5)::INT) AS vote_share,
    coalesce(test_log.correct_first_attempt, (vote_share >= 0.5)::INT) AS correct_first_attempt
FROM test_log
LEFT JOIN (SELECT DISTINCT * FROM model_scores WHERE isfinite(score)) USING (row_id)
GROUP BY row_id, test_log.correct_first_attempt
