"""Tests for growing a subtree and routing rows through it within a single task."""

import numpy as np
import pytest

from firsttry.models.binning import N_BINS, N_FEATURES
from firsttry.models.trees import growth
from firsttry.models.trees.growth import TreeParams, grow_branches, pack_sample_counts
from firsttry.models.trees.splits import (
    NODE_DTYPE,
    TreeRouter,
    concat_sorted_by_key,
    make_root_stubs,
)

BINS = np.random.default_rng(0).integers(
    0, N_BINS, (12_000, N_FEATURES), dtype=np.uint8
)
LABELS = np.random.default_rng(1).integers(0, N_BINS, len(BINS)) < BINS[:, :3].mean(
    axis=1
)
BIN_VALUES = np.tile(np.arange(N_BINS, dtype=float), (N_FEATURES, 1))


def grow_splits(**settings) -> np.ndarray:
    """Grow one tree on all rows and return its splits in descending priority order."""
    root = np.array([(1, len(BINS), LABELS.sum(), np.inf)], NODE_DTYPE)
    slots = np.zeros(len(BINS), int)
    sample_counts = pack_sample_counts(np.ones(len(BINS), np.uint8), LABELS)
    splits = grow_branches(
        TreeParams(**settings), root, slots, BINS, sample_counts, BIN_VALUES
    )
    return splits[np.lexsort((splits["key"], -splits["priority"]))]


@pytest.mark.parametrize("max_leaves", [10, 300])
def test_max_leaves_limits_growth_and_keeps_top_splits(max_leaves):
    capped = grow_splits(max_leaves=max_leaves)
    uncapped = grow_splits()
    assert len(capped) < 2 * max_leaves < len(uncapped)
    assert np.array_equal(capped[:max_leaves], uncapped[:max_leaves])


@pytest.mark.parametrize("max_depth", [1, 7, 12])
def test_columnar_routing_matches_lookup_routing(max_depth):
    splits = concat_sorted_by_key(
        make_root_stubs(np.zeros(1, int), 1.0, 0.5), grow_splits(max_depth=max_depth)
    )
    router = TreeRouter(splits)
    edges = np.full(len(BINS), -1)
    for edge, rows in router.rows_by_edge(np.ascontiguousarray(BINS.T), 0):
        edges[rows] = edge
        assert (
            len(rows)
            == splits["right_weight" if edge % 2 else "left_weight"][edge // 2]
        )
    assert (edges == router.route(BINS, 0)).all()


def test_log_lookup_table_matches_direct_computation(monkeypatch):
    grow_splits(criterion="entropy", max_depth=1)
    with monkeypatch.context() as patch:
        patch.setattr(
            np, "log", lambda *_, **__: pytest.fail("A logarithm was computed anew.")
        )
        lookup_splits = grow_splits(criterion="entropy")
    monkeypatch.setattr(growth, "LISTED_COUNTS", 0)
    assert np.array_equal(lookup_splits, grow_splits(criterion="entropy"))


@pytest.mark.parametrize(
    "settings", [{}, {"feature_share": 0.1}, {"min_split_rows": 14}]
)
def test_fast_path_finds_same_splits_without_enumerating_all_thresholds(
    monkeypatch, settings
):
    with monkeypatch.context() as patch:
        patch.delattr(growth._Level, "cuts_by_sorting")
        fast_path_splits = grow_splits(**settings)
    monkeypatch.setattr(TreeParams, "is_plain", False)
    assert np.array_equal(fast_path_splits, grow_splits(**settings))


def test_random_splitter_evaluates_one_threshold_per_feature(monkeypatch):
    original_gain = growth.GAIN_FUNCTIONS["gini"]
    candidate_counts = []
    monkeypatch.setitem(
        growth.GAIN_FUNCTIONS,
        "gini",
        lambda *args: candidate_counts.append(args[0].size) or original_gain(*args),
    )
    splits = grow_splits(splitter="random")
    assert 0 < sum(candidate_counts) <= N_FEATURES * len(splits)


@pytest.mark.parametrize("max_depth", [3, 7])
def test_rows_by_edge_returns_only_selected_edges(max_depth):
    router = TreeRouter(
        concat_sorted_by_key(
            make_root_stubs(np.zeros(1, int), 1.0, 0.5),
            grow_splits(max_depth=max_depth),
        )
    )
    edges = router.route(BINS, 0)
    edge_mask = router.next_split < 0
    edge_mask[::2] = False
    rows_by_edge = dict(router.rows_by_edge(np.ascontiguousarray(BINS.T), 0, edge_mask))
    assert list(rows_by_edge) == np.flatnonzero(edge_mask).tolist()
    assert all(
        np.array_equal(rows, np.flatnonzero(edges == edge))
        for edge, rows in rows_by_edge.items()
    )


@pytest.mark.parametrize(
    "n_rows", [0, 100, growth.SMALL_NODE_ROWS + 1, growth.COUNTED_ROWS + 100]
)
def test_histogram_counts_are_exact_for_small_and_large_nodes(n_rows):
    rows = np.random.default_rng(2).integers(0, len(BINS), n_rows)
    sample_counts = (rows % 16).astype(np.uint8)
    histogram = growth.build_histogram(
        growth.padded(BINS), rows, pack_sample_counts(sample_counts, LABELS[rows])
    )
    expected = [
        [np.bincount(column, weights, N_BINS) for column in BINS[rows].T]
        for weights in (sample_counts, sample_counts * LABELS[rows])
    ]
    assert np.array_equal(
        growth.unpack_counts(histogram).T.reshape(2, N_FEATURES, N_BINS), expected
    )
