"""Brute-force reference implementations for validating the distributed learners."""

from collections.abc import Iterator

import numpy as np

from firsttry.schema import FEATURES


def make_noisy_dataset(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate features with 40 possible values each and noisy labels that depend on three of them."""
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 40, (n_rows, len(FEATURES))) / 10 - 2
    log_odds = 0.8 + 1.5 * features[:, 0] - features[:, 3] * features[:, 7]
    return features, (rng.random(n_rows) < chance(log_odds)).astype(int)


def chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def iter_leaf_rows(
    features, merit, depth: int, allowed, indices=None
) -> Iterator[np.ndarray]:
    """Yield each leaf's row indices in a tree that greedily maximizes the total leaf ``merit``."""
    indices = np.arange(len(features)) if indices is None else indices
    best_gain, best_split = 1e-9, None
    for column in features[indices].T if depth else ():
        for threshold in np.unique(column)[:-1]:
            split = indices[column <= threshold], indices[column > threshold]
            gain = sum(map(merit, split)) - merit(indices)
            if gain > best_gain and all(map(allowed, split)):
                best_gain, best_split = gain, split
    if best_split is None:
        yield indices
        return
    for child_indices in best_split:
        yield from iter_leaf_rows(features, merit, depth - 1, allowed, child_indices)


def predict_tree(
    features, merit, value, depth: int, allowed=lambda indices: True
) -> np.ndarray:
    """Return the leaf ``value`` for each row, using the tree built by :func:`iter_leaf_rows`."""
    predictions = np.empty(len(features))
    for indices in iter_leaf_rows(features, merit, depth, allowed):
        predictions[indices] = value(indices)
    return predictions


def fit_penalized_logistic(design, labels, penalties, offset=0.0) -> np.ndarray:
    """Return the weights that minimize log loss plus ``penalties`` / 2 times the squared weights."""
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        probs = chance(design @ weights + offset)
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalties)
        weights -= (
            np.linalg.solve(hessian, design.T @ (probs - labels) + penalties * weights)
            / 2
        )
    return weights


def sort_by_distance(
    train: np.ndarray, query: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return training row indices and squared distances, nearest first, with ties in row order."""
    squared_distances = sum((train[:, i] - query[i]) ** 2 for i in range(len(query)))
    order = np.argsort(squared_distances, kind="stable")
    return order, squared_distances[order]
