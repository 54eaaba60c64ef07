"""Tree hyperparameters and in-memory tree growth on a bounded set of rows."""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from firsttry.models.binning import N_BINS, N_FEATURES
from firsttry.models.draws import bootstrap_counts, hash_ids, uniform
from firsttry.models.records import take_unchecked
from firsttry.models.trees.splits import (
    FEATURE_INDICES,
    MAX_DEPTH,
    NODE_DTYPE,
    NODE_BITS,
    NODE_MASK,
    TREE_MASK,
    Candidates,
    make_child_nodes,
    break_ties_randomly,
    make_splits,
    strip_forest_id,
)

# Up to this many rows, sorting a node is cheaper than scanning its histogram.
HISTOGRAM_ROWS = 640

# Small nodes are split in batches of about this many rows, which fit in the CPU cache.
SORTED_ROWS = 1 << 14

# Batch sizes for histograms: rows counted at a time, and pairs of nodes searched at a time.
COUNTED_ROWS = 1 << 14
SPLITS_PER_STEP = 12

# Up to this many rows, one bincount call covers all features; above it, each feature gets a call.
SMALL_NODE_ROWS = 2048

# Each row of bins is padded to this many bytes so that NumPy can copy it in one operation.
PADDED_WIDTH = 16

# Entropy uses an n * log(n) lookup table for nodes with fewer rows than this.
LISTED_COUNTS = 1 << 18

# A node's histogram has a cell for each feature and bin.
HISTOGRAM_CELLS_PER_NODE = N_FEATURES * N_BINS
_FEATURE_CELL_OFFSETS = FEATURE_INDICES * N_BINS

# Maps a packed count byte to its two nibbles placed 32 bits apart, so one sum accumulates both.
_PACKED_COUNTS_LOOKUP = np.array(
    [(packed & 15) + (packed >> 4 << 32) for packed in range(256)], float
)


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for row sampling and node splitting in each tree of a forest.

    For 0/1 labels Gini impurity is twice the squared error, so ``gini`` grows regression trees as
    well as classification trees. Rows are weighted by their bootstrap sample counts.
    """

    sample_share: float | None = 1.0
    """Fraction of rows sampled with replacement; None uses each row exactly once."""
    feature_share: float = 1.0
    """Fraction of features available to each tree; the feature count is rounded down."""
    criterion: str = "gini"
    """``gini`` or ``entropy``."""
    splitter: str = "best"
    """``best`` tries all thresholds; ``random`` tries one random threshold per feature."""
    max_depth: int = MAX_DEPTH
    max_leaves: int | None = None
    """If set, a tree keeps only the earliest splits in best-first order, up to this many leaves."""
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    seed: int = 0

    def __post_init__(self):
        if self.criterion not in GAIN_FUNCTIONS or self.splitter not in (
            "best",
            "random",
        ):
            raise ValueError(
                f"Unknown criterion or splitter: {self.criterion}, {self.splitter}"
            )
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must be from 1 to {MAX_DEPTH}.")

    def draws(self, row_ids: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Return each row's sample count per tree. The two arrays are broadcast to one shape."""
        if self.sample_share is None:
            return np.ones(np.broadcast(row_ids, trees).shape, np.uint8)
        return bootstrap_counts(
            row_ids, hash_ids(trees & TREE_MASK, self.seed), self.sample_share
        )

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are impure and meet the size and depth limits."""
        return (
            (nodes["sum"] > 0)
            & (nodes["sum"] < nodes["weight"])
            & (nodes["weight"] >= max(self.min_split_rows, 2 * self.min_leaf_rows))
            & ((nodes["key"] & NODE_MASK) < 1 << self.max_depth)
        )

    @property
    def is_plain(self) -> bool:
        """Whether every bin boundary is a candidate split, scored by squared error reduction."""
        return (self.criterion, self.splitter, self.min_leaf_rows) == (
            "gini",
            "best",
            1,
        )

    def best_splits(self, candidates: Candidates, bin_values: np.ndarray) -> np.ndarray:
        """Return each node's best split. The gain is negative if the node has no valid split."""
        dtype = candidates.left_weight.dtype
        weight, ones = (
            candidates.per_column(candidates.nodes[f].astype(dtype))
            for f in ("weight", "sum")
        )
        min_rows = self.min_leaf_rows
        is_valid = (candidates.left_weight >= min_rows) & (
            candidates.left_weight <= weight - min_rows
        )
        if self.feature_share < 1:
            is_valid &= candidates.per_column(
                self.open_features(candidates.nodes["key"] >> NODE_BITS)
            )
        gain_fn = GAIN_FUNCTIONS[self.criterion]
        if self.splitter == "best":
            return candidates.best(
                gain_fn(candidates.left_weight, candidates.left_sum, weight, ones),
                is_valid,
            )
        is_valid &= self._at_random_threshold(candidates, weight, bin_values)
        sampled = np.flatnonzero(is_valid)
        left_totals = (
            totals.take(sampled)
            for totals in (candidates.left_weight, candidates.left_sum)
        )
        sampled_gains = gain_fn(
            *left_totals,
            *(totals.take(sampled % len(totals)) for totals in (weight, ones)),
        )
        gain = np.zeros(is_valid.shape, sampled_gains.dtype)
        gain.put(sampled, sampled_gains)
        return candidates.best(gain, is_valid)

    def open_features(self, trees: np.ndarray) -> np.ndarray:
        """Return a (feature, tree) mask of the features that each tree may split on."""
        random_scores = uniform(hash_ids(trees & TREE_MASK, self.seed), FEATURE_INDICES)
        n_selected = max(1, math.floor(self.feature_share * N_FEATURES))
        return random_scores <= np.sort(random_scores, axis=0)[n_selected - 1]

    def _at_random_threshold(
        self, candidates: Candidates, weight: np.ndarray, bin_values: np.ndarray
    ) -> np.ndarray:
        """Mark one candidate per node and feature, at a uniform random point in its value range."""
        values = bin_values[FEATURE_INDICES, candidates.bins]
        low, high = (
            np.minimum.reduceat(
                np.where(mask, values, np.inf), candidates.starts, axis=1
            )
            for mask in (candidates.left_weight > 0, candidates.left_weight == weight)
        )
        fraction = uniform(
            hash_ids(strip_forest_id(candidates.nodes["key"]), self.seed),
            FEATURE_INDICES,
        )
        goes_left = values <= candidates.per_column(
            low * (1 - fraction) + high * fraction
        )
        return goes_left & ~np.roll(goes_left, -1, axis=1)


def _squared_error_gain(left_weight, left_ones, weight, ones) -> np.ndarray:
    """Compute the squared error reduction, in place because this dominates training time."""
    gain = left_weight * (ones / weight)
    gain -= left_ones
    gain *= gain
    gain *= weight
    denominator = weight - left_weight
    denominator *= left_weight
    denominator += (
        1e-20  # Avoid division by zero for splits with an empty side (invalid anyway).
    )
    gain /= denominator
    return gain


def _entropy_gain(left_weight, left_ones, weight, ones) -> np.ndarray:
    use_lookup = weight.max(initial=0) < LISTED_COUNTS

    def n_log_n(counts: np.ndarray) -> np.ndarray:
        return (
            _n_log_n_table().take(counts.astype(np.intp))
            if use_lookup
            else _n_log_n(counts)
        )

    def entropy(rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
        return n_log_n(rows) - n_log_n(positives) - n_log_n(rows - positives)

    child_entropy = entropy(left_weight, left_ones) + entropy(
        weight - left_weight, ones - left_ones
    )
    return entropy(weight, ones) - child_entropy


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1), dtype=float)


@cache
def _n_log_n_table() -> np.ndarray:
    return _n_log_n(np.arange(LISTED_COUNTS))


GAIN_FUNCTIONS = {"gini": _squared_error_gain, "entropy": _entropy_gain}


def pack_sample_counts(sample_counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack each row's sample count into a byte's low nibble and, for label 1, its high nibble."""
    return sample_counts * (1 + 16 * labels.astype(np.uint8))


def padded(bins: np.ndarray) -> np.ndarray:
    """Return the bin matrix with each row zero-padded to ``PADDED_WIDTH`` bytes."""
    padded_bins = np.zeros((len(bins), PADDED_WIDTH), np.uint8)
    row_dtype = f"V{N_FEATURES}"
    padded_bins[:, :N_FEATURES].view(row_dtype)[:] = np.ascontiguousarray(bins).view(
        row_dtype
    )
    return padded_bins


def build_histogram(
    bins: np.ndarray, rows: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Sum packed sample counts per cell for ``rows`` of padded ``bins``; see :func:`unpack_counts`."""
    counts = np.zeros(HISTOGRAM_CELLS_PER_NODE, "<i8")
    for start in range(0, len(rows), COUNTED_ROWS):
        batch = slice(start, start + COUNTED_ROWS)
        columns, weights = take_unchecked(bins, rows[batch]).T[
            :N_FEATURES
        ], take_unchecked(_PACKED_COUNTS_LOOKUP, draws[batch])
        if len(weights) > SMALL_NODE_ROWS:
            batch_counts = np.concatenate(
                [np.bincount(column, weights, N_BINS) for column in columns]
            )
        else:
            cells = columns.astype(np.intp, order="C")
            cells += _FEATURE_CELL_OFFSETS
            batch_counts = np.bincount(
                cells.ravel(), weights[None].repeat(N_FEATURES, 0).ravel()
            )
        counts[: len(batch_counts)] += batch_counts.astype(np.int64)
    return counts


def unpack_counts(counts: np.ndarray) -> np.ndarray:
    """View a packed histogram as pairs of sample counts: all rows, and rows with label 1."""
    return counts.view("<i4").reshape(HISTOGRAM_CELLS_PER_NODE, 2)


def find_histogram_candidates(nodes: np.ndarray, counts: np.ndarray) -> Candidates:
    """Build candidate splits for ``nodes`` from row counts of shape (feature, node, label, bin)."""
    if counts[0].sum() < 2**24:
        counts = counts.astype(np.float32)
    return Candidates.of_histograms(
        nodes, counts[:, :, 0] + counts[:, :, 1], counts[:, :, 1]
    )


def grow_branches(
    params: TreeParams,
    nodes: np.ndarray,
    node_indices: np.ndarray,
    bins: np.ndarray,
    draws: np.ndarray,
    bin_values: np.ndarray,
    floor: float = 0.0,
) -> np.ndarray:
    """Return the splits grown from ``nodes`` down to the minimum priority ``floor``.

    ``node_indices`` maps each row to its node. Large nodes are split first, using histograms.
    Small nodes are deferred and then finished by sorting. Both phases run best-first, to avoid
    computing splits that a leaf cap would discard.
    """
    max_splits = params.max_leaves if len(nodes) == 1 else None
    state = _GrowthState(params, bins, draws, bin_values, max_splits, floor)
    node_rows = [np.arange(len(node_indices))]
    if len(nodes) > 1:
        node_rows = np.split(
            node_indices.argsort(kind="stable"), np.bincount(node_indices).cumsum()[:-1]
        )
    state.finish_small(state.split_big(nodes, node_rows))
    return state.splits()


class _GrowthState:
    """Accumulates the splits made on a set of rows.

    Once a branch has ``most_splits`` splits, no lower-priority split can survive the leaf cap. The
    lowest priority among them then becomes the ``floor`` below which growth stops.
    """

    def __init__(
        self,
        params: TreeParams,
        bins: np.ndarray,
        draws: np.ndarray,
        bin_values: np.ndarray,
        max_splits: int | None,
        floor: float,
    ):
        self.rules = params
        self.bin_values = bin_values
        self.most_splits = max_splits
        self.bins = padded(bins)
        self.draws = np.ascontiguousarray(draws)
        self.made = []
        self.best_priorities = np.empty(0)
        self.floor = floor

    def splits(self) -> np.ndarray:
        """Return the recorded splits whose priority is at least ``floor``."""
        splits = np.concatenate(self.made)
        return splits.compress(splits["priority"] >= self.floor)

    def split_big(
        self, nodes: np.ndarray, node_rows: Sequence[np.ndarray]
    ) -> list[tuple]:
        """Split ``nodes`` and their large descendants; return the small nodes with their rows.

        Uses histogram subtraction: only the smaller child's histogram is built, and its sibling's
        is derived from the parent's.
        """
        chunks = np.array_split(self.bins, len(self.bins) // COUNTED_ROWS + 1)
        columns = np.hstack(
            [np.ascontiguousarray(chunk.T[:N_FEATURES]) for chunk in chunks]
        )
        dtype = np.float32 if nodes["weight"].sum() < 2**24 else np.float64
        frontier, small_nodes = [], []

        def build_cumulative_histogram(rows: np.ndarray) -> np.ndarray:
            counts = build_histogram(
                self.bins, rows, take_unchecked(self.draws, rows)
            ).reshape(N_FEATURES, N_BINS)
            totals = unpack_counts(counts.cumsum(axis=1, out=counts)).T.astype(
                dtype, order="C"
            )
            return totals.reshape(2, N_FEATURES, N_BINS)

        def enqueue_best_splits(
            nodes: np.ndarray, node_rows: Sequence, totals: Sequence
        ) -> None:
            candidates = Candidates.of_running_totals(
                nodes, *np.concatenate(totals, axis=2)
            )
            splits, child_nodes, is_splittable = self._make(
                self.rules.best_splits(candidates, self.bin_values)
            )
            sort_keys = zip((-splits["priority"]).tolist(), splits["key"].tolist())
            conditions = zip(splits["feature"].tolist(), splits["cut"].tolist())
            children = [
                _Node(*x) if wanted else None
                for x, wanted in zip(child_nodes.tolist(), is_splittable)
            ]
            for entry in zip(
                sort_keys,
                conditions,
                node_rows,
                totals,
                zip(children[::2], children[1::2]),
            ):
                if any(entry[-1]):
                    heapq.heappush(frontier, entry)

        enqueue_best_splits(
            nodes, node_rows, [build_cumulative_histogram(rows) for rows in node_rows]
        )
        while frontier:
            large_nodes = []
            while frontier and len(large_nodes) < 2 * SPLITS_PER_STEP:
                (neg_priority, _), (feature, cut), rows, totals, children = (
                    heapq.heappop(frontier)
                )
                if -neg_priority < self.floor:
                    continue
                goes_right = take_unchecked(columns[feature], rows) > cut
                chunks = [
                    take_unchecked(rows, mask.nonzero()[0])
                    for mask in (~goes_right, goes_right)
                ]
                smaller_rows = min(chunks, key=len)
                smaller_totals = None
                for node, child_rows in zip(children, chunks):
                    if node and node.weight > HISTOGRAM_ROWS:
                        smaller_totals = (
                            build_cumulative_histogram(smaller_rows)
                            if smaller_totals is None
                            else smaller_totals
                        )
                        large_nodes.append(
                            (
                                node,
                                child_rows,
                                (
                                    smaller_totals
                                    if child_rows is smaller_rows
                                    else totals - smaller_totals
                                ),
                            )
                        )
                    elif node:
                        small_nodes.append((node, child_rows))
            if large_nodes:
                next_nodes, *rows_and_totals = zip(*large_nodes)
                enqueue_best_splits(
                    np.array(list(next_nodes), NODE_DTYPE), *rows_and_totals
                )
        return small_nodes

    def finish_small(self, pending: list[tuple]) -> None:
        """Grow the ``pending`` nodes to their leaves, refilling the batch as rows reach a leaf."""
        pending = sorted(pending, key=lambda entry: entry[0].priority)
        level = _Level(
            np.empty(0, NODE_DTYPE), np.empty(0, np.intp), self.bins[:0], self.draws[:0]
        )
        while True:
            new_entries, n_rows = [], len(level.slots)
            while (
                pending
                and n_rows < SORTED_ROWS
                and pending[-1][0].priority >= self.floor
            ):
                new_entries.append(pending.pop())
                n_rows += len(new_entries[-1][1])
            if new_entries:
                nodes, node_rows = map(list, zip(*new_entries))
                rows = np.concatenate(node_rows)
                node_indices = len(level.nodes) + np.arange(len(nodes)).repeat(
                    list(map(len, node_rows))
                )
                added = (
                    np.array(nodes, NODE_DTYPE),
                    node_indices,
                    take_unchecked(self.bins, rows),
                    take_unchecked(self.draws, rows),
                )
                level = _Level(*map(np.concatenate, zip(level, added)))
            if not n_rows:
                return
            if self.rules.is_plain:
                splits = level.plain_splits(self.rules)
            else:
                splits = self.rules.best_splits(
                    level.cuts_by_sorting(), self.bin_values
                )
            level = level.after(*self._make(splits))

    def _make(self, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Record ``splits``; return them, their child nodes, and a mask of children to split."""
        self.made.append(splits)
        if self.most_splits:
            priorities = np.append(self.best_priorities, splits["priority"])
            self.best_priorities = np.sort(priorities)[-self.most_splits :]
            if len(priorities) >= self.most_splits:
                self.floor = max(self.floor, self.best_priorities[0])
        # A node with no valid split has a negative priority, so it is always below the floor.
        child_nodes = make_child_nodes(splits)
        return (
            splits,
            child_nodes,
            (child_nodes["priority"] >= self.floor) & self.rules.may_split(child_nodes),
        )


class _Node(NamedTuple):
    """A single ``NODE_DTYPE`` record."""

    key: int
    weight: float
    sum: float
    priority: float


class _Level(NamedTuple):
    """A batch of nodes, with each row's node index (``slots``), bins and packed sample counts."""

    nodes: np.ndarray
    slots: np.ndarray
    bins: np.ndarray
    draws: np.ndarray

    def after(
        self, splits: np.ndarray, child_nodes: np.ndarray, wanted: np.ndarray
    ) -> "_Level":
        """Apply one split per node and return the ``wanted`` child nodes with their rows."""
        features, cuts = (
            take_unchecked(splits[x].astype(np.intp), self.slots)
            for x in ("feature", "cut")
        )
        features += np.arange(0, self.bins.size, PADDED_WIDTH)
        child_indices = 2 * self.slots + (
            take_unchecked(self.bins.ravel(), features) > cuts
        )
        rows = np.flatnonzero(take_unchecked(wanted, child_indices))
        child_indices = take_unchecked(
            wanted.cumsum() - 1, take_unchecked(child_indices, rows)
        )
        return _Level(
            child_nodes.compress(wanted),
            child_indices,
            take_unchecked(self.bins, rows),
            take_unchecked(self.draws, rows),
        )

    def plain_splits(self, params: TreeParams) -> np.ndarray:
        """Find the best splits when ``params.is_plain``, without materializing all candidates.

        Equivalent to choosing from :meth:`cuts_by_sorting`. Features are scored a few at a time in
        buffers that fit in the CPU cache. Gains are compared by their integer bit patterns, with
        -1 marking an invalid split.
        """
        nodes, n_rows = self.nodes, len(self.slots)
        sizes = np.bincount(self.slots, minlength=len(nodes))
        last_indices = sizes.cumsum() - 1
        weight, ones = (nodes[name].astype("f4") for name in ("weight", "sum"))
        weight, mean = weight.repeat(sizes), (ones / weight).repeat(sizes)
        cumsum_resets = np.zeros(n_rows, np.uint32)
        cumsum_resets[last_indices[:-1] + 1] = (
            nodes["sum"] * 0x10000 + nodes["weight"]
        )[:-1]
        node_and_draws = (self.slots << 16 | self.draws).astype(np.uint32)
        words = self.bins.view("<u4").T[: N_FEATURES // 4].copy()
        sorted_keys, totals, gains = np.empty((3, N_FEATURES, n_rows), np.uint32)
        scratch = np.empty(words.shape, np.int32)
        left_weight, float_scratch = np.empty((2, *words.shape), np.float32)
        for byte in range(4):
            packed = sorted_keys[byte::4]
            left_totals = totals[byte::4]
            gain = gains[byte::4].view("f4")
            (np.right_shift if byte else np.left_shift)(
                words, abs(8 * byte - 8), out=packed
            )
            packed &= 0xFF00
            packed |= node_and_draws
            packed.sort(axis=1)
            draws = np.bitwise_and(packed, 0xFF, out=scratch.view("u4"))
            draws *= 0x1001
            draws &= 0x000F000F
            draws -= cumsum_resets
            draws.cumsum(axis=1, dtype=np.uint32, out=left_totals)
            left_weight[:] = np.bitwise_and(left_totals.view("i4"), 0xFFFF, out=scratch)
            float_scratch[:] = np.right_shift(left_totals.view("i4"), 16, out=scratch)
            np.multiply(left_weight, mean, out=gain)
            gain -= float_scratch
            gain *= gain
            gain *= weight
            np.subtract(weight, left_weight, out=float_scratch)
            float_scratch *= left_weight
            with np.errstate(divide="ignore", invalid="ignore"):
                gain /= float_scratch
            # Mask splits within a bin: adjacent keys in the same bin differ only in the low byte.
            np.bitwise_xor(
                packed[:, :-1], packed[:, 1:], out=scratch.view("u4")[:, :-1]
            )
            scratch -= 0x100
            scratch >>= 31
            np.bitwise_or(gain.view("i4"), scratch, out=gain.view("i4"))
        gains = gains.view("i4")
        if params.feature_share < 1:
            feature_mask = params.open_features(nodes["key"] >> NODE_BITS)
            gains |= (feature_mask.view(np.int8) - 1).repeat(sizes, axis=1)
        column_max = gains.max(axis=0)
        column_max[last_indices] = -1
        node_max = np.maximum.reduceat(column_max, last_indices - sizes + 1)
        target_gains = node_max.repeat(sizes)
        target_gains[last_indices[node_max >= 0]] = -2
        feature, column = break_ties_randomly(nodes, sizes, gains == target_gains)
        lower, upper = (
            sorted_keys[feature, np.minimum(column + x, n_rows - 1)] >> 8
            for x in (0, 1)
        )
        cut = ((lower & 0xFF).astype(int) + (upper & 0xFF) - 1) // 2
        gain = np.where(node_max < 0, -1, node_max.view("f4"))
        left_totals = totals[feature, column]
        return make_splits(
            nodes, feature, cut, gain, left_totals & 0xFFFF, left_totals >> 16
        )

    def cuts_by_sorting(self) -> Candidates:
        # Pack node index, bin and sample counts into one integer so a single sort orders all three.
        packed = self.bins.T[:N_FEATURES].astype(np.uint32, order="C")
        packed <<= 8
        packed |= (self.slots << 16 | self.draws).astype(np.uint32)
        packed.sort(axis=1)
        # Widen the two count nibbles to 16 bits each so one cumulative sum accumulates both.
        counts = packed & 0xFF
        counts *= 0x1001
        counts &= 0x000F000F
        sizes = np.bincount(self.slots, minlength=len(self.nodes))
        totals = (self.nodes["sum"] * 0x10000 + self.nodes["weight"]).astype(np.uint32)
        counts[:, sizes.cumsum()[:-1]] -= totals[:-1]
        counts.cumsum(axis=1, dtype=np.uint32, out=counts)
        left_weight, left_ones = (
            half.astype("u2").astype("f4") for half in (counts, counts >> 16)
        )
        packed >>= 8
        return Candidates(
            self.nodes, sizes, packed.astype(np.uint8), left_weight, left_ones
        )
