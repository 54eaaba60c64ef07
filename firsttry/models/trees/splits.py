"""Flat split-table representation of decision trees, and best-split selection.

Nodes use binary heap numbering: the root is 1 and the children of n are 2n and 2n + 1. A split's
``key`` packs its forest ID (15 bits), tree ID (16 bits) and node ID (32 bits). Every tree also has
a *root stub*, a dummy split at node 0 that sends all rows right, to the root. As a result, even a
single-leaf tree has a row in the table, and a tree has as many rows as leaves.

Each node has a ``weight`` and a ``sum``: the row count and positive-label count in a random forest,
or the Hessian and negative gradient of the loss in boosting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from firsttry.models.binning import N_BINS, N_FEATURES
from firsttry.models.draws import uniform
from firsttry.models.records import take_unchecked, make_records, find_run_starts

NODE_BITS = 32
NODE_MASK = (1 << NODE_BITS) - 1
TREE_BITS = 16
TREE_MASK = (1 << TREE_BITS) - 1
MAX_DEPTH = 30

# A split's priority is the minimum gain on its path from the root. Best-first growth creates
# splits in priority order.
NODE_DTYPE = np.dtype(
    [("key", "i8"), ("weight", "f8"), ("sum", "f8"), ("priority", "f8")]
)
SPLIT_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("feature", "i4"),
        ("cut", "i4"),
        ("gain", "f8"),
        ("priority", "f8"),
        ("left_weight", "f8"),
        ("left_sum", "f8"),
        ("right_weight", "f8"),
        ("right_sum", "f8"),
    ]
)

FEATURE_INDICES = np.arange(N_FEATURES)[:, None]

# Every LEVELS_PER_PASS levels, rows that have reached a leaf are dropped from the working set,
# provided that at most SWEPT_SHARE of its rows remain.
LEVELS_PER_PASS = 2
SWEPT_SHARE = 0.6

# Maximum number of splits for which a tree's edge indices fit in one byte.
SMALL_TREE_SPLITS = 128

# Up to this many edges, one linear scan per edge is cheaper than sorting the rows once.
SEARCHED_EDGES = 12


def make_root_stubs(
    tree_ids: np.ndarray, weights: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Create a root stub for each tree from the weight and sum of its root."""
    return make_records(
        SPLIT_DTYPE,
        key=tree_ids << NODE_BITS,
        cut=-1,
        priority=np.inf,
        right_weight=weights,
        right_sum=sums,
    )


def concat_sorted_by_key(*tables: np.ndarray) -> np.ndarray:
    """Concatenate split tables or node tables and sort the result by key."""
    records = np.concatenate(tables)
    return records.take(records["key"].argsort())


def get_tree_ids(records: np.ndarray) -> np.ndarray:
    """Return the packed forest and tree ID of each split or node."""
    return records["key"] >> NODE_BITS


def strip_forest_id(keys: np.ndarray) -> np.ndarray:
    """Clear the forest ID so that random draws do not depend on which forests train together."""
    return keys & (TREE_MASK << NODE_BITS | NODE_MASK)


def get_child_totals(splits: np.ndarray, stat: str) -> np.ndarray:
    """Return the ``weight`` or ``sum`` of each split's left and right child, interleaved."""
    return np.column_stack([splits[f"left_{stat}"], splits[f"right_{stat}"]]).ravel()


def compute_child_values(splits: np.ndarray, l2_penalty: float = 0.0) -> np.ndarray:
    """Compute each child's leaf value: its sum divided by its weight, with L2 regularization."""
    sums = get_child_totals(splits, "sum")
    weights = get_child_totals(splits, "weight") + l2_penalty
    return np.divide(sums, weights, out=np.zeros_like(sums), where=weights > 0)


def get_child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the keys of each node's left and right child, interleaved."""
    return ((keys + (keys & NODE_MASK))[:, None] + (0, 1)).ravel()


def make_child_nodes(splits: np.ndarray) -> np.ndarray:
    """Create the left and right child node of each split, interleaved."""
    return make_records(
        NODE_DTYPE,
        key=get_child_keys(splits["key"]),
        weight=get_child_totals(splits, "weight"),
        sum=get_child_totals(splits, "sum"),
        priority=splits["priority"].repeat(2),
    )


def find_key_positions(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the position of each key in ``sorted_keys``, or -1 if it is missing."""
    positions = np.searchsorted(sorted_keys, keys)
    return np.where(np.append(sorted_keys, -1)[positions] == keys, positions, -1)


class TreeRouter:
    """Routes binned rows through the trees of a split table sorted by key.

    A row's destination is an *edge* index: twice the position of its last split, plus 1 if it
    went right. This is also the index of its leaf in the result of :func:`compute_child_values`.
    """

    def __init__(self, splits: np.ndarray):
        self.keys, self.features, self.cuts = (
            splits[f].copy() for f in ("key", "feature", "cut")
        )
        self.edge_keys = get_child_keys(self.keys)
        self.next_split = find_key_positions(self.keys, self.edge_keys)

    def route(self, bins: np.ndarray, tree_ids: np.ndarray | int) -> np.ndarray:
        """Return each row's leaf edge, given one tree ID per row or a single ID for all rows."""
        features, cuts, left_edges, has_next_split = self._steps
        flat_bins = bins.ravel()
        rows = np.arange(len(bins))
        edges = np.empty(len(bins), np.intp)
        row_offsets = rows * N_FEATURES
        current_edges = np.full(
            len(bins), 2 * np.searchsorted(self.keys, tree_ids << NODE_BITS) + 1
        )
        while len(rows):
            for _ in range(LEVELS_PER_PASS):
                flat_indices = take_unchecked(features, current_edges)
                flat_indices += row_offsets
                goes_right = take_unchecked(flat_bins, flat_indices) > take_unchecked(
                    cuts, current_edges
                )
                current_edges = take_unchecked(left_edges, current_edges)
                current_edges += goes_right
            active = take_unchecked(has_next_split, current_edges)
            if np.count_nonzero(active) <= SWEPT_SHARE * len(rows):
                edges[rows] = current_edges
                active = np.flatnonzero(active)
                rows = take_unchecked(rows, active)
                current_edges = take_unchecked(current_edges, active)
                row_offsets = rows * N_FEATURES
        return edges

    def route_columns(self, columns: np.ndarray, tree_id: int = 0) -> np.ndarray:
        """Like :meth:`route`, for feature-major bins. Edges are relative to the tree's root stub.

        For small trees, each split compares a whole column, which is much faster than lookups.
        """
        start, end = self.keys.searchsorted(
            [tree_id << NODE_BITS, tree_id + 1 << NODE_BITS]
        ).tolist()
        if end - start > SMALL_TREE_SPLITS:
            return self.route(columns.T, tree_id) - 2 * start
        edges = np.ones(columns.shape[1], np.uint8)
        for edge, split in enumerate(self.next_split[2 * start : 2 * end].tolist()):
            if split >= 0:
                delta = (columns[self.features[split]] > int(self.cuts[split])).view(
                    np.uint8
                )
                delta += 2 * (split - start) - edge
                delta *= (edges == edge).view(np.uint8)
                edges += delta
        return edges

    def rows_by_edge(
        self, columns: np.ndarray, tree_id: int, edge_mask: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(edge, row indices)`` for each non-empty leaf edge of one tree.

        If given, ``edge_mask`` has one entry per edge of the table and selects the edges to yield.
        """
        bounds = self.keys.searchsorted(
            [tree_id << NODE_BITS, tree_id + 1 << NODE_BITS]
        )
        start, end = (2 * bounds).tolist()
        is_selected = (
            self.next_split[start:end] < 0
            if edge_mask is None
            else edge_mask[start:end]
        )
        edges, group_edges = (
            self.route_columns(columns, tree_id),
            np.flatnonzero(is_selected).tolist(),
        )
        if len(group_edges) <= SEARCHED_EDGES:
            row_groups = (np.flatnonzero(edges == edge) for edge in group_edges)
        else:
            order = edges.argsort(kind="stable")
            run_starts = find_run_starts(edges.take(order))
            group_edges, row_groups = edges[order[run_starts]].tolist(), np.split(
                order, run_starts[1:]
            )
        for edge, rows in zip(group_edges, row_groups):
            if is_selected[edge] and len(rows):
                yield start + edge, rows

    @cached_property
    def _steps(self) -> tuple[np.ndarray, ...]:
        """Per-edge lookup tables: the next split's feature, cut, left edge and whether it exists.

        Leaf edges point to themselves.
        """
        has_next_split = self.next_split >= 0
        next_split = self.next_split
        cuts = np.where(has_next_split, self.cuts[next_split], N_BINS - 1).astype(
            np.uint8
        )
        left_edges = np.where(
            has_next_split, 2 * next_split, np.arange(len(next_split))
        )
        return (
            self.features[next_split].astype(np.intp),
            cuts,
            left_edges,
            has_next_split,
        )

    def edges_after_pruning(self, keep_mask: np.ndarray) -> np.ndarray:
        """Map each edge to the edge where its rows end if only the ``keep_mask`` splits remain."""
        if keep_mask.all():
            return np.arange(2 * len(keep_mask))
        node_ids = self.keys & NODE_MASK
        parent_edges = (
            2 * np.searchsorted(self.keys, self.keys - node_ids + node_ids // 2)
            + node_ids % 2
        )
        edge_map = np.where(
            keep_mask.repeat(2), np.arange(2 * len(keep_mask)), parent_edges.repeat(2)
        )
        for _ in range(MAX_DEPTH.bit_length()):
            edge_map = edge_map[edge_map]
        return edge_map


def make_splits(
    nodes: np.ndarray,
    feature: np.ndarray,
    cut: np.ndarray,
    gain: np.ndarray,
    left_weight: np.ndarray,
    left_sum: np.ndarray,
) -> np.ndarray:
    """Create one split record per node."""
    return make_records(
        SPLIT_DTYPE,
        key=nodes["key"],
        feature=feature,
        cut=cut,
        gain=gain,
        priority=np.minimum(gain, nodes["priority"]),
        left_weight=left_weight,
        left_sum=left_sum,
        right_weight=nodes["weight"] - left_weight,
        right_sum=nodes["sum"] - left_sum,
    )


def break_ties_randomly(
    nodes: np.ndarray, sizes: np.ndarray, is_best: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best feature and cut column, choosing uniformly among tied features."""
    flat_indices = np.flatnonzero(is_best)
    features = flat_indices // is_best.shape[1]
    columns = flat_indices - features * is_best.shape[1]
    node_indices = np.arange(len(nodes))
    feature_node_ids = features * len(node_indices) + take_unchecked(
        node_indices.repeat(sizes), columns
    )
    run_starts = find_run_starts(feature_node_ids)
    best_column = np.full((N_FEATURES, len(node_indices)), -1)
    best_column.put(feature_node_ids[run_starts], columns[run_starts])
    tie_breakers = uniform(strip_forest_id(nodes["key"]), FEATURE_INDICES)
    feature = ((best_column >= 0) + tie_breakers).argmax(axis=0)
    return feature, np.maximum(
        best_column[feature, node_indices], sizes.cumsum() - sizes
    )


@dataclass(frozen=True)
class Candidates:
    """Candidate splits for a set of nodes, stored in arrays with one row per feature.

    Each node occupies ``sizes`` columns, ordered by ``bins``. A column represents the cut after
    its bin and holds the weight and sum of the resulting left child.
    """

    nodes: np.ndarray
    sizes: np.ndarray
    bins: np.ndarray
    left_weight: np.ndarray
    left_sum: np.ndarray

    @staticmethod
    def of_histograms(
        nodes: np.ndarray, weights: np.ndarray, sums: np.ndarray
    ) -> "Candidates":
        """Build candidates and node totals from histograms of shape (feature, node, bin)."""
        cumulative_totals = (
            x.cumsum(axis=2).reshape(N_FEATURES, -1) for x in (weights, sums)
        )
        return Candidates.of_running_totals(nodes, *cumulative_totals)

    @staticmethod
    def of_running_totals(
        nodes: np.ndarray, weights: np.ndarray, sums: np.ndarray
    ) -> "Candidates":
        """Build candidates from per-node cumulative bin totals of shape (feature, node * bin)."""
        nodes = nodes.copy()
        last_bins = slice(N_BINS - 1, None, N_BINS)
        nodes["weight"], nodes["sum"] = weights[0, last_bins], sums[0, last_bins]
        bins = np.tile(np.arange(N_BINS, dtype=np.uint8), (N_FEATURES, len(nodes)))
        return Candidates(nodes, np.full(len(nodes), N_BINS), bins, weights, sums)

    @cached_property
    def starts(self) -> np.ndarray:
        """The index of each node's first column."""
        return self.sizes.cumsum() - self.sizes

    def per_column(self, node_values: np.ndarray) -> np.ndarray:
        """Repeat each node's value (along the last axis) for each of the node's columns."""
        return node_values.repeat(self.sizes, axis=-1)

    def best(self, gain: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
        """Return each node's valid split with the highest gain. The gain is -1 if none is valid."""
        is_valid[:, :-1] &= self.bins[:, :-1] != self.bins[:, 1:]
        gain = np.fmax(gain, 0, out=gain)
        gain *= is_valid
        max_gain = np.maximum.reduceat(
            gain.max(axis=0) - ~is_valid.any(axis=0), self.starts
        )
        is_valid &= gain == self.per_column(max_gain)
        feature, column = break_ties_randomly(self.nodes, self.sizes, is_valid)
        left_totals = self.left_weight[feature, column], self.left_sum[feature, column]
        return make_splits(
            self.nodes,
            feature,
            self._cut_midway(feature, column),
            max_gain,
            *left_totals,
        )

    def _cut_midway(self, feature: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Return the midpoint of the empty bins between the two sides of each selected cut."""
        n_columns = self.bins.shape[1]
        flat_indices = self.per_column(feature * n_columns) + np.arange(n_columns)
        cumulative_weights = take_unchecked(self.left_weight.ravel(), flat_indices)
        weight_at_cut = self.per_column(cumulative_weights[column])
        last_left = self.starts + np.add.reduceat(
            cumulative_weights < weight_at_cut, self.starts
        )
        first_right = self.starts + np.add.reduceat(
            cumulative_weights <= weight_at_cut, self.starts
        )
        lower_bin, upper_bin = (
            self.bins[feature, np.minimum(index, n_columns - 1)].astype(np.intp)
            for index in (last_left, first_right)
        )
        return (lower_bin + upper_bin - 1) // 2
