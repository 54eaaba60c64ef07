"""Gradient-boosted trees fit on a bounded sample of nodes, small enough to ship with every task."""

from typing import NamedTuple

import numpy as np

from firsttry.llm.linear import sigmoid

_N_BINS = 32


class BoostedTrees(NamedTuple):
    """Complete binary trees in heap order: the root is 1, and node i has children 2i and 2i + 1."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample (column) in ``features``."""
        n_samples = features.shape[1]
        n_leaves = self.leaf_value.shape[1]
        sample_idx = np.arange(n_samples)
        margins = np.zeros(n_samples)
        for feature, threshold, leaf_value in zip(*self):
            node = np.ones(n_samples, np.int64)
            feature_offsets = feature * n_samples
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    features.take(feature_offsets[node] + sample_idx) > threshold[node]
                )
            margins += leaf_value[node - n_leaves]
        return margins


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the log loss, with histogram splits over quantile bins.

    Each tree level uses a random third of the features to avoid relying on any single feature.
    """
    rng = np.random.default_rng(0)
    quantiles = np.arange(_N_BINS - 1) / (_N_BINS - 1)
    edges = np.quantile(features, quantiles, axis=1, method="lower").T
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, features)], np.uint8)
    shape = (n_trees, 1 << depth)
    trees = BoostedTrees(
        np.zeros(shape, np.int64), np.zeros(shape, np.float32), np.zeros(shape)
    )
    sample_idx = np.arange(len(labels))
    margins = np.zeros(len(labels))
    for feature, threshold, leaf_value in zip(*trees):
        probs = sigmoid(margins)
        derivatives = (labels - probs, probs * (1 - probs))
        node = np.zeros(len(labels), np.int64)
        for width in 1 << np.arange(depth):
            candidate_features = rng.permutation(len(bins))[: len(bins) // 3 + 1]
            best_idx, split_bins = _best_splits(
                bins[candidate_features], node, width, derivatives
            )
            split_features = candidate_features[best_idx]
            feature[width : 2 * width] = split_features
            threshold[width : 2 * width] = edges[split_features, split_bins]
            node = 2 * node + (
                bins[split_features[node], sample_idx] > split_bins[node]
            )
        neg_gradient, hessian = (
            np.bincount(node, values, 1 << depth) for values in derivatives
        )
        leaf_value[:] = learning_rate * neg_gradient / (hessian + 1)
        margins += leaf_value[node]
    return trees


def _best_splits(
    bins: np.ndarray, node: np.ndarray, width: int, derivatives: tuple
) -> tuple:
    """Return the best split feature and the left child's last bin for each of ``width`` nodes."""
    node_offsets = node * _N_BINS
    histograms = [
        [np.bincount(node_offsets + row, x, width * _N_BINS) for row in bins]
        for x in derivatives
    ]
    left = np.reshape(histograms, (2, len(bins), width, _N_BINS)).cumsum(axis=3)
    left, right = left[..., :-1], left[..., -1:] - left[..., :-1]
    gain = sum(
        neg_gradient**2 / (hessian + 1) for neg_gradient, hessian in (left, right)
    )
    return np.divmod(
        gain.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1), _N_BINS - 1
    )
