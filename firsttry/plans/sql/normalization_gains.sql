WITH pairs AS (
    SELECT model, row_id, correct_first_attempt AS label,
        max(prediction) FILTER (scaling = 'raw') AS raw,
        max(prediction) FILTER (scaling = 'normalized') AS normalized
    FROM model_predictions JOIN feature_test USING (row_id)
    WHERE isfinite(prediction) AND correct_first_attempt IN (0, 1)
    GROUP BY ALL
), errors AS (
    SELECT model, count(raw) AS n_raw, count(normalized) AS n_normalized,
        count(raw) FILTER (normalized IS NOT NULL) AS n_both,
        sqrt(avg(pow(raw - label, 2)) FILTER (normalized IS NOT NULL)) AS raw_rmse,
        sqrt(avg(pow(normalized - label, 2)) FILTER (raw IS NOT NULL)) AS normalized_rmse
    FROM (SELECT DISTINCT model FROM model_predictions) LEFT JOIN pairs USING (model)
    GROUP BY model
)
SELECT *, normalized_rmse / nullif(raw_rmse, 0) AS rmse_ratio FROM errors
