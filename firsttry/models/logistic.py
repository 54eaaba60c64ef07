"""L2-regularized logistic regression, solved to machine precision by Newton's method."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from firsttry.models.training import (
    TrainingSet,
    to_class_predictions,
    score_rows,
    with_prediction,
)

MAX_EVALUATIONS = 200
STEP_TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))


@dataclass(frozen=True)
class LogisticRegression:
    """Minimizes the summed log loss plus ``penalty`` / 2 times the squared weights.

    Weights are penalized on the original feature scale; the intercept is not penalized. Each Newton
    step is one pass over the data that aggregates 183 values, and about seven steps are enough.
    Spark ML's quasi-Newton solver needs twice as many passes and stops about 1e-7 from the minimum.
    """

    penalty: float = 1.0

    def predict(self, train: TrainingSet, rows: DataFrame) -> DataFrame:
        """Fit the weights and classify ``rows``."""
        if train.mean_label in (None, 0, 1):
            return to_class_predictions(with_prediction(rows, train.mean_label))
        scaling = train.scaling

        def evaluate_objective(weights: np.ndarray) -> np.ndarray:
            def evaluate_block(block: np.ndarray) -> np.ndarray:
                return _loss_and_derivatives(
                    _with_intercept(block["features"]), block["label"], weights
                )

            return train.scaled_blocks.total(evaluate_block)

        fitted_weights = _minimize(
            evaluate_objective, np.append(0, self.penalty / scaling.spread**2)
        )

        def predict_proba(features: np.ndarray) -> np.ndarray:
            return sigmoid(
                (_with_intercept(scaling.apply(features)) * fitted_weights).sum(axis=1)
            )

        return to_class_predictions(score_rows(rows, predict_proba))


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def _loss_and_derivatives(
    design_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the log loss, its gradient and its flattened Hessian as one concatenated array."""
    log_odds = design_matrix @ weights
    probability = sigmoid(log_odds)
    loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
    gradient = (probability - labels) @ design_matrix
    hessian = (design_matrix.T * (probability * (1 - probability))) @ design_matrix
    return np.concatenate([[loss], gradient, hessian.ravel()])


def _minimize(
    objective: Callable[[np.ndarray], np.ndarray], penalties: np.ndarray
) -> np.ndarray:
    """Run Newton's method from zero weights, halving any step that increases the penalized loss."""
    n_weights = len(penalties)
    weights = np.zeros(n_weights)
    step = np.zeros(n_weights)
    best_loss = np.inf
    for _ in range(MAX_EVALUATIONS):
        candidate = weights - step
        terms = objective(candidate)
        loss = terms[0] + penalties @ candidate**2 / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights, best_loss = candidate, loss
        hessian = terms[1 + n_weights :].reshape(n_weights, n_weights) + np.diag(
            penalties
        )
        step = np.linalg.solve(hessian, terms[1 : 1 + n_weights] + penalties * weights)
        if np.abs(step).max() < STEP_TOLERANCE:
            return weights - step
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_EVALUATIONS} passes."
    )
