"""End-to-end tests for the model jobs, run with their full-size hyperparameters."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, stddev_pop

from firsttry.functions.numeric import rmse
from firsttry.plans import predictions
from firsttry.schema import FEATURES


def relative_rmse(predictions_df, label: str = "label") -> float:
    """Return the RMSE of the predictions divided by that of the best constant predictor."""
    prediction_col = col(
        "probability" if "probability" in predictions_df.columns else "prediction"
    )
    valid_df = predictions_df.where(col(label).isin(0, 1) & prediction_col.isNotNull())
    return valid_df.agg(rmse(prediction_col, col(label)) / stddev_pop(label)).first()[0]


@pytest.mark.parametrize(
    "job, limit",
    [
        (predictions.predict_decision_tree, 1.35),
        (predictions.predict_random_forest, 0.97),
        (predictions.predict_bagged_trees, 0.97),
        (predictions.predict_gradient_boosting, 0.92),
        (predictions.predict_regularized_boosting, 0.97),
        (predictions.predict_adaptive_boosting, 0.97),
        (predictions.predict_logistic_regression, 0.92),
        (predictions.predict_neural_network, 0.92),
        (predictions.predict_bagged_neighbors, 1.0),
    ],
)
def test_holdout_error_is_within_bounds(spark, sample_tables, job, limit):
    assert 0.7 < relative_rmse(job(spark, sample_tables)) < limit


def test_student_and_step_rates_have_highest_feature_importance(spark, sample_tables):
    result = predictions.forest_feature_importance(spark, sample_tables).collect()
    ranked_features = [
        row.feature for row in sorted(result, key=lambda row: -row.importance)
    ]
    assert sorted(ranked_features) == sorted(FEATURES) and set(ranked_features[:2]) == {
        "student_rate",
        "step_rate",
    }
    assert sum(row.importance for row in result) == pytest.approx(1)


def assert_first_best_selected(rows: list, score_col: str) -> None:
    """Assert that only the first top-scoring row is marked best and has a test RMSE.

    ``rows`` must be ordered by their hyperparameter settings.
    """
    best_row = max(rows, key=lambda row: row[score_col])
    assert [row for row in rows if row.is_best] == [best_row]
    assert [row for row in rows if row.test_rmse is not None] == [best_row]
