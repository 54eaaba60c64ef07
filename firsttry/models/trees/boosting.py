"""Boosted shallow trees: gradient boosting, its regularized second-order form, and AdaBoost.R2.

The binned rows stay cached on the executors. Each level of each tree takes one pass, in which
every partition returns fixed-size histograms; nothing that grows with the data is shuffled.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from firsttry.models.binning import N_BINS, N_FEATURES
from firsttry.models.blocks import Blocks
from firsttry.models.logistic import sigmoid
from firsttry.models.records import take_unchecked
from firsttry.models.training import (
    TrainingSet,
    to_class_predictions,
    score_rows,
    with_prediction,
)
from firsttry.models.trees.splits import (
    Candidates,
    TreeRouter,
    compute_child_values,
    make_child_nodes,
    find_key_positions,
    concat_sorted_by_key,
    get_child_totals,
    make_root_stubs,
)
from firsttry.session import SMALL_ARROW_BATCH_SETTINGS, session_defaults
from firsttry.workspace import RollingTable

# Materializing the scores costs more than a pass, so it is deferred until the pending trees exceed
# this many levels in total. On small partitions that cost is mostly fixed, so the limit is higher.
MAX_PENDING_LEVELS = 9
PENDING_LEVELS_IF_SMALL = 24
SMALL_PARTITION_ROWS = 50_000

# Every pass incurs per-task overhead, so each core gets one task of up to this many rows.
PARTITION_ROWS = 1 << 21

# Launching a task costs more than aggregating this many small partitions, so they share one task.
SMALL_PARTITIONS_PER_TASK = 5

# Number of updates between checkpoints of the scores to shared storage. If an executor is lost,
# its partitions are recomputed from the last checkpoint.
UPDATES_PER_CHECKPOINT = 32

# Rows are aggregated in batches of this size so that their statistics stay in the CPU cache.
MEASURED_ROWS = 1 << 15

# Row statistics are rounded to multiples of this so that sums are independent of summation order.
STATISTIC_QUANTIZATION_STEP = 2.0**-26

# Maps labels and scores to per-row statistics: weights, sums, and any additional statistics.
RowStatisticsFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


class Tree(NamedTuple):
    """A single tree and the value of each of its edges."""

    router: TreeRouter
    values: np.ndarray

    def __call__(self, bins: np.ndarray) -> np.ndarray:
        return self.values[self.router.route(bins, 0)]


class ScoreUpdate(NamedTuple):
    """A tree's score increments, indexed by label and edge."""

    router: TreeRouter
    values_by_label: np.ndarray


class _Columns(NamedTuple):
    """A block of rows in columnar layout. ``bins`` has one row per feature."""

    scores: np.ndarray
    labels: np.ndarray
    bins: np.ndarray

    @staticmethod
    def of(block: np.ndarray) -> "_Columns":
        n_rows = len(block) // (8 + 1 + N_FEATURES)
        scores, labels, bins = np.split(block, [8 * n_rows, 9 * n_rows])
        return _Columns(
            scores.view(float), labels.view(np.int8), bins.reshape(N_FEATURES, -1)
        )

    def as_bytes(self) -> np.ndarray:
        return np.concatenate([column.ravel().view(np.uint8) for column in self])


class ScoredRows:
    """Training rows with a running score that each new tree updates. Must be closed after use.

    The scores are cached, and each tree is applied to them once.
    """

    def __init__(self, blocks: Blocks, start: float):
        min_rows = SMALL_PARTITIONS_PER_TASK * SMALL_PARTITION_ROWS
        self._blocks = blocks.for_many_passes(min_rows, PARTITION_ROWS)
        self._table = RollingTable(blocks.frame.sparkSession)
        self._pending: list[ScoreUpdate] = []
        self._pending_levels = self._n_updates = 0
        self._cached: DataFrame | None = None
        is_small = blocks.n_rows < SMALL_PARTITION_ROWS * blocks.n_partitions
        self._most_pending_levels = (
            PENDING_LEVELS_IF_SMALL if is_small else MAX_PENDING_LEVELS
        )
        self._update(partial(_init_block_scores, start))

    def add(self, update: ScoreUpdate, depth: int) -> None:
        """Apply the score update from a tree of the given ``depth`` to every row."""
        self._pending.append(update)
        self._pending_levels += depth
        if self._pending_levels > self._most_pending_levels:
            self._update(partial(_update_block_scores, self._pending))

    def close(self) -> None:
        """Unpersist the cached scores and delete their checkpoint."""
        self._cached.unpersist()
        self._table.discard()

    def histograms(
        self, splits: np.ndarray, keys: np.ndarray, statistics: RowStatisticsFn
    ) -> np.ndarray:
        """Compute histograms of shape (statistic, feature, node, bin) for the leaf ``keys``."""
        histogram_fn = partial(
            _compute_block_histograms,
            TreeRouter(splits),
            keys,
            statistics,
            self._pending,
        )
        return self._blocks.total(histogram_fn).reshape(
            -1, N_FEATURES, len(keys), N_BINS
        )

    def _update(self, update_fn: Callable[[np.ndarray], np.ndarray]) -> None:
        rescored = self._blocks.rewrite(update_fn)
        self._n_updates += 1
        if self._n_updates % UPDATES_PER_CHECKPOINT == 0:
            rescored = self._table.replace(rescored)
        rescored.persist().write.format("noop").mode("append").save()
        if self._cached is not None:
            self._cached.unpersist()
        self._cached = rescored
        self._blocks = replace(self._blocks, frame=rescored, dtype=np.dtype(np.uint8))
        self._pending, self._pending_levels = [], 0


@contextmanager
def _open_scored_rows(train: TrainingSet, start: float) -> Iterator[ScoredRows]:
    blocks = train.blocks
    with session_defaults(train.spark, SMALL_ARROW_BATCH_SETTINGS), closing(
        ScoredRows(blocks, start)
    ) as rows:
        yield rows


def _init_block_scores(score: float, block: np.ndarray) -> np.ndarray:
    return _Columns(block["score"] + score, block["label"], block["bins"].T).as_bytes()


def _scores(pending: list[ScoreUpdate], rows: _Columns) -> np.ndarray:
    scores = rows.scores.copy()
    for router, values in pending:
        indices = 2 * router.route_columns(rows.bins).astype(np.int32) + rows.labels
        scores += take_unchecked(values.T.ravel(), indices)
    return scores


def _update_block_scores(pending: list[ScoreUpdate], block: np.ndarray) -> np.ndarray:
    rows = _Columns.of(block)
    return rows._replace(scores=_scores(pending, rows)).as_bytes()


def _compute_block_histograms(
    router: TreeRouter,
    keys: np.ndarray,
    statistics: RowStatisticsFn,
    pending: list[ScoreUpdate],
    block: np.ndarray,
) -> np.ndarray:
    rows, edge_to_slot = _Columns.of(block), find_key_positions(keys, router.edge_keys)
    edges = router.route_columns(rows.bins)
    if len(selected := np.flatnonzero(take_unchecked(edge_to_slot >= 0, edges))) < len(
        edges
    ):
        rows, edges = _Columns(
            *(take_unchecked(x, selected, axis=-1) for x in rows)
        ), take_unchecked(edges, selected)
    scores = _scores(pending, rows)
    n_cells = len(keys) * N_BINS
    sums = 0
    for start in range(0, max(len(edges), 1), MEASURED_ROWS):
        batch = slice(start, start + MEASURED_ROWS)
        values = np.array(statistics(rows.labels[batch], scores[batch]), float)
        np.rint(
            np.multiply(values, 1 / STATISTIC_QUANTIZATION_STEP, out=values), out=values
        )
        offsets = take_unchecked(edge_to_slot * N_BINS, edges[batch]).astype(
            np.min_scalar_type(n_cells - 1)
        )
        batch_sums = np.empty((len(values), N_FEATURES, n_cells))
        for feature, bins in enumerate(rows.bins[:, batch]):
            cells = (offsets + bins).astype(np.intp)
            batch_sums[:, feature] = [
                np.bincount(cells, value, n_cells) for value in values
            ]
        sums += batch_sums
    return sums * STATISTIC_QUANTIZATION_STEP


def grow_tree(
    rows: ScoredRows,
    statistics: RowStatisticsFn,
    depth: int,
    penalty: float,
    min_leaf_weight: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow one tree and return its splits and the total of each statistic at each edge.

    A split's gain is the increase in sum^2 / (weight + penalty). Only the lower-weight child's
    histogram is computed from the rows; its sibling's is derived by subtraction from the parent's.
    """
    splits = make_root_stubs(np.zeros(1, np.int64), 0.0, 0.0)
    nodes = make_child_nodes(splits)[1:]
    histograms = rows.histograms(splits, nodes["key"], statistics)
    root_totals = histograms[:, 0, 0].sum(axis=1)
    splits["right_weight"], splits["right_sum"] = root_totals[:2]
    edge_totals = [np.column_stack([np.zeros_like(root_totals), root_totals])]
    for level in range(1, depth + 1):
        candidates = Candidates.of_histograms(nodes, *histograms[:2])
        best = _best_splits(candidates, penalty, min_leaf_weight)
        has_gain = best["gain"] > 0
        best = best[has_gain]
        parent_histograms = histograms[:, :, has_gain]
        splits = concat_sorted_by_key(splits, best)
        nodes = make_child_nodes(best)
        edge_totals.append(_compute_child_totals(parent_histograms, best))
        if level == depth or not len(best):
            break
        smaller_child = 2 * np.arange(len(best)) + (
            best["right_weight"] < best["left_weight"]
        )
        histograms = parent_histograms.repeat(2, axis=2)
        histograms[:, :, smaller_child] = rows.histograms(
            splits, nodes["key"][smaller_child], statistics
        )
        histograms[:, :, smaller_child ^ 1] -= histograms[:, :, smaller_child]
    return splits, np.concatenate(edge_totals, axis=1)


def _compute_child_totals(histograms: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Compute each statistic's total per child from the parents' histograms and splits."""
    node_indices = np.arange(len(splits))
    cumulative = histograms[:, splits["feature"], node_indices].cumsum(axis=2)
    left = cumulative[:, node_indices, splits["cut"]]
    return np.stack([left, cumulative[:, :, -1] - left], axis=2).reshape(
        len(histograms), -1
    )


def _best_splits(
    candidates: Candidates, penalty: float, min_leaf_weight: float
) -> np.ndarray:
    def node_score(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return sums * sums / (np.maximum(weights, min_leaf_weight) + penalty)

    weight = candidates.per_column(candidates.nodes["weight"])
    total = candidates.per_column(candidates.nodes["sum"])
    right_weight = weight - candidates.left_weight
    right_sum = total - candidates.left_sum
    split_score = node_score(candidates.left_sum, candidates.left_weight) + node_score(
        right_sum, right_weight
    )
    has_gain = split_score > node_score(total, weight) * (1 + 1e-12)
    is_valid = (
        np.minimum(candidates.left_weight, right_weight) >= min_leaf_weight
    ) & has_gain
    return candidates.best(split_score - node_score(total, weight), is_valid)


@dataclass(frozen=True)
class GradientBoosting:
    """Friedman's gradient boosting under logistic loss.

    Each tree is a least-squares fit to the residuals, and each leaf takes one Newton step.
    """

    n_trees: int = 200
    max_depth: int = 3
    learning_rate: float = 0.1

    def predict(self, train: TrainingSet, rows: DataFrame) -> DataFrame:
        """Fit the trees sequentially and classify ``rows``."""
        if train.mean_label in (None, 0, 1):
            return to_class_predictions(with_prediction(rows, train.mean_label))
        base_score = math.log(train.mean_label / (1 - train.mean_label))
        bins = train.bins
        trees = []
        with _open_scored_rows(train, base_score) as scored_rows:
            for _ in range(self.n_trees):
                splits, newton_steps = self._next_tree(scored_rows)
                tree = Tree(TreeRouter(splits), self.learning_rate * newton_steps)
                trees.append(tree)
                scored_rows.add(
                    ScoreUpdate(tree.router, np.stack([tree.values] * 2)),
                    self.max_depth,
                )

        def predict_proba(features: np.ndarray) -> np.ndarray:
            binned = bins.apply(features)
            return sigmoid(sum((tree(binned) for tree in trees), base_score))

        return to_class_predictions(score_rows(rows, predict_proba))

    def _next_tree(self, scored_rows: ScoredRows) -> tuple[np.ndarray, np.ndarray]:
        def compute_statistics(
            labels: np.ndarray, log_odds: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            hessian, residual = _logistic_derivatives(labels, log_odds)
            return np.ones(len(labels)), residual, hessian

        splits, (_, residual, hessian) = grow_tree(
            scored_rows, compute_statistics, self.max_depth, 0.0, 1.0
        )
        return splits, residual / np.where(hessian > 0, hessian, np.inf)


@dataclass(frozen=True)
class RegularizedBoosting(GradientBoosting):
    """Second-order boosting with an L2 penalty on leaf values (Chen and Guestrin, 2016)."""

    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    penalty: float = 1.0
    min_leaf_curvature: float = 1.0

    def _next_tree(self, scored_rows: ScoredRows) -> tuple[np.ndarray, np.ndarray]:
        splits, _ = grow_tree(
            scored_rows,
            _logistic_derivatives,
            self.max_depth,
            self.penalty,
            self.min_leaf_curvature,
        )
        return splits, compute_child_values(splits, self.penalty)


def _logistic_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, ...]:
    probability = sigmoid(log_odds)
    return probability * (1 - probability), labels - probability


@dataclass(frozen=True)
class AdaptiveBoosting:
    """AdaBoost.R2 with linear loss (Drucker, 1997); predicts the trees' weighted median."""

    n_trees: int = 50
    max_depth: int = 3

    def predict(self, train: TrainingSet, rows: DataFrame) -> DataFrame:
        """Fit trees to reweighted rows and score ``rows``. Stop early at a loss of 0 or >= 0.5."""
        if not train.n_rows:
            return with_prediction(rows, None)
        bins, trees, tree_weights = train.bins, [], []
        with _open_scored_rows(train, 0.0) as log_weights:
            for _ in range(self.n_trees):
                splits, _ = grow_tree(
                    log_weights,
                    _weighted_label_stats,
                    self.max_depth,
                    0.0,
                    STATISTIC_QUANTIZATION_STEP,
                )
                tree = Tree(TreeRouter(splits), compute_child_values(splits).clip(0, 1))
                positive_weights = get_child_totals(splits, "sum")
                weights = np.stack(
                    [
                        get_child_totals(splits, "weight") - positive_weights,
                        positive_weights,
                    ]
                )
                errors = np.stack([tree.values, 1 - tree.values]) * (weights > 0)
                losses = errors / (errors.max() or 1.0)
                mean_loss = (weights * losses).sum() / weights.sum()
                if mean_loss >= 0.5 and trees:
                    break
                trees.append(tree)
                if not 0 < mean_loss < 0.5:
                    tree_weights.append(1.0)
                    break
                tree_weights.append(math.log((1 - mean_loss) / mean_loss))
                # Downweight well-predicted rows, then normalize to a mean weight of 1.
                log_weight_delta = (losses - 1) * tree_weights[-1]
                log_weight_delta -= math.log(
                    (weights * np.exp(log_weight_delta)).sum() / train.n_rows
                )
                log_weights.add(
                    ScoreUpdate(tree.router, log_weight_delta), self.max_depth
                )

        def predict_weighted_median(features: np.ndarray) -> np.ndarray:
            binned = bins.apply(features)
            outputs = np.column_stack([tree(binned) for tree in trees])
            cumulative_weights = np.array(tree_weights)[outputs.argsort(axis=1)].cumsum(
                axis=1
            )
            median_index = (cumulative_weights < sum(tree_weights) / 2).sum(axis=1)
            return np.sort(outputs, axis=1)[np.arange(len(outputs)), median_index]

        return score_rows(rows, predict_weighted_median)


def _weighted_label_stats(
    labels: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    weights = np.exp(log_weights)
    return weights, weights * labels
