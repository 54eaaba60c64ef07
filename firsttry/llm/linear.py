"""Logistic regression on a small number of dense features, fitted to bounded samples."""

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's log-odds; the last weight is the bias. Equal rows give identical sums."""
    return (features * weights[:-1]).sum(axis=1) + weights[-1]


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray | float = 1.0
) -> np.ndarray:
    """Minimise the log loss plus half the squared L2 norm of the weights by damped Newton steps.

    The penalty applies to standardised features; the returned weights are on the original scale.
    """
    if not len(labels):
        return np.zeros(features.shape[1] + 1)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        signed_margins = (1 - 2 * labels) * (design @ weights)
        return (
            np.sum(sample_weight * np.logaddexp(0, signed_margins))
            + weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    while True:
        probs = sigmoid(design @ weights)
        gradient = design.T @ (sample_weight * (probs - labels)) + weights
        hessian = design.T * (sample_weight * probs * (1 - probs)) @ design + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if not step @ gradient > 1e-6 * current_loss:
            coefficients = weights[:-1] / scale
            return np.append(coefficients, weights[-1] - coefficients @ mean)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
