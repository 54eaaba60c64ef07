"""Tests for decision trees and forests."""

import heapq
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, expr, lit

from firsttry import settings
from firsttry.models.binning import N_BINS, N_FEATURES, fit_bins
from firsttry.models.blocks import Blocks
from firsttry.models.draws import bootstrap_counts
from firsttry.models.records import make_records, to_table
from firsttry.models.training import TrainingSet, with_prediction
from firsttry.models.trees.forest import Forest, PortableForest
from firsttry.models.trees.splits import NODE_DTYPE, NODE_BITS, NODE_MASK
from firsttry.models.trees.wave import (
    CELL_COUNT_DTYPE,
    HISTOGRAM_CELLS_PER_NODE,
    ForestSpec,
    Wave,
)
from tests.brute_force import make_noisy_dataset, predict_tree
from tests.support import collect_in_row_order, make_model_input

X, Y = make_noisy_dataset(600)
SINGLE_TREE = Forest(n_trees=1, sample_share=None)

# Force deep distributed growth, several tree batches, many blocks and tiled scoring on 600 rows.
TINY_LIMITS = {
    settings.BRANCH_ROWS: 100,
    settings.OPEN_NODES: 18,
    settings.BLOCK_ROWS: 25,
    settings.GROUP_ROWS: 30,
}


@pytest.fixture(scope="module")
def train(spark):
    return TrainingSet(make_model_input(spark, X, Y))


def collect_tree_splits(forest: Forest, train: TrainingSet) -> list[dict]:
    """Return each tree's splits keyed by node ID, excluding the root stub."""
    trees = [{} for _ in range(forest.n_trees)]
    for split in forest.splits(train).collect():
        if node := split.key & NODE_MASK:
            trees[split.key >> NODE_BITS][node] = split
    return trees


def squared_error_merit(rows):
    return Y[rows].sum() ** 2 / len(rows)


def entropy_merit(rows):
    return sum(n * np.log(n / len(rows)) for n in np.bincount(Y[rows]) if n)


@pytest.mark.parametrize(
    "criterion, merit", [("gini", squared_error_merit), ("entropy", entropy_merit)]
)
def test_tree_matches_exhaustive_split_search(train, criterion, merit):
    tree = replace(SINGLE_TREE, criterion=criterion, max_depth=3, min_leaf_rows=25)
    expected = predict_tree(
        X, merit, lambda rows: Y[rows].mean(), 3, lambda rows: len(rows) >= 25
    )
    assert collect_in_row_order(tree.predict(train, train.rows)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("splitter", ["best", "random"])
def test_unpruned_tree_fits_training_data_exactly(train, splitter):
    tree = replace(SINGLE_TREE, splitter=splitter, vote=True)
    assert (collect_in_row_order(tree.predict(train, train.rows)) == Y).all()


def test_zero_gain_split_is_allowed_and_tied_leaf_votes_zero(spark):
    features = np.zeros((6, X.shape[1]))
    features[:, :2] = [(0, 0), (0, 1), (1, 0), (1, 1), (5, 5), (5, 5)]
    train_set = TrainingSet(
        make_model_input(spark, features, np.array([0, 1, 1, 0, 1, 0]))
    )
    votes = collect_in_row_order(
        replace(SINGLE_TREE, vote=True).predict(train_set, train_set.rows)
    )
    assert votes.tolist() == [0, 1, 1, 0, 0, 0]


@pytest.mark.parametrize("max_leaves", [None, 6])
def test_size_limits_do_not_change_predictions(spark, train, configure, max_leaves):
    forest = Forest(n_trees=5, max_leaves=max_leaves)
    expected = collect_in_row_order(forest.predict(train, train.rows))
    configure(TINY_LIMITS)
    repartitioned_train = TrainingSet(train.rows.repartition(5))
    assert (
        collect_in_row_order(forest.predict(repartitioned_train, train.rows))
        == expected
    ).all()


def test_large_group_of_identical_rows_becomes_leaf_in_distributed_phase(
    spark, configure
):
    configure(TINY_LIMITS)
    features = np.where(np.arange(len(X))[:, None] < 200, X[0], X)
    train_set = TrainingSet(make_model_input(spark, features, Y))
    predictions = collect_in_row_order(SINGLE_TREE.predict(train_set, train_set.rows))
    assert predictions[:200] == pytest.approx(Y[:200].mean())
    assert (predictions[200:] == Y[200:]).all()


def test_trees_respect_hyperparameter_limits(train):
    forest = Forest(
        n_trees=6, max_depth=7, max_leaves=20, min_split_rows=14, feature_share=0.3
    )
    trees = collect_tree_splits(forest, train)
    for tree in trees:
        assert len(tree) == 19 and max(tree) < 2**7
        assert all(node == 1 or node // 2 in tree for node in tree)
        assert all(
            split.left_weight + split.right_weight >= 14 for split in tree.values()
        )
    features_per_tree = [
        frozenset(split.feature for split in tree.values()) for tree in trees
    ]
    assert max(map(len, features_per_tree)) == 3 and len(set(features_per_tree)) > 1


def test_max_leaves_matches_best_first_growth(train):
    (uncapped,) = collect_tree_splits(SINGLE_TREE, train)
    (capped,) = collect_tree_splits(replace(SINGLE_TREE, max_leaves=12), train)
    frontier = [(-uncapped[1].gain, 1)]
    expected = set()
    while len(expected) < 11:
        _, node = heapq.heappop(frontier)
        expected.add(node)
        for child in {2 * node, 2 * node + 1} & uncapped.keys():
            heapq.heappush(frontier, (-uncapped[child].gain, child))
    assert capped.keys() == expected


def test_save_load_round_trip_preserves_predictions(spark, train, tmp_path):
    forest = Forest(n_trees=8, max_leaves=30)
    model = forest.fit(train)
    model.save(spark, str(tmp_path / "model"))
    before, after = (
        collect_in_row_order(
            with_prediction(train.rows, fitted_model.prediction(spark))
        )
        for fitted_model in (model, PortableForest.load(spark, str(tmp_path / "model")))
    )
    assert (before == after).all()
    assert before == pytest.approx(
        collect_in_row_order(forest.predict(train, train.rows)), abs=1e-9
    )


def test_fit_rejects_forest_of_unbounded_size(train):
    with pytest.raises(ValueError, match="too big"):
        Forest().fit(train)


def test_bins_separate_rare_and_adjacent_values(spark):
    values = np.array([0.0] * 500 + [-1e300, 1.0, np.nextafter(1.0, 2), 1e300])
    features = np.tile(values[:, None], X.shape[1])
    bins = fit_bins(make_model_input(spark, features, np.zeros(len(values))))
    bin_indices = bins.apply(np.unique(features, axis=0))[:, 0].astype(int)
    assert (np.diff(bin_indices) > 0).all()


def generate_rows(spark, n_rows: int, first_feature_expr: str, label_expr: str):
    features = array(expr(first_feature_expr), *[lit(0)] * (N_FEATURES - 1)).cast(
        "array<double>"
    )
    df = spark.range(n_rows).withColumn("features", features)
    return df.selectExpr("id AS row_id", f"int({label_expr}) AS label", "features")


def test_tree_splits_on_very_sparse_feature(spark):
    df = generate_rows(spark, 2_000_000, "int(id % 50000 = 7)", "id % 50000 = 7")
    (tree,) = collect_tree_splits(SINGLE_TREE, TrainingSet(df))
    assert [(split.right_weight, split.right_sum) for split in tree.values()] == [
        (40, 40)
    ]


def test_tree_is_refined_on_raw_values_when_bins_are_too_coarse(spark):
    features = np.zeros((2000, N_FEATURES))
    labels = np.zeros(2000)
    features[:, 7] = np.arange(2000)
    labels[np.random.default_rng(0).choice(2000, 20, replace=False)] = 1
    train_set = TrainingSet(make_model_input(spark, features, labels))
    shifted_df = make_model_input(spark, features + 0.4, labels)
    assert (
        collect_in_row_order(
            replace(SINGLE_TREE, vote=True).predict(train_set, shifted_df)
        )
        == labels
    ).all()


def test_distributed_leaf_refinement_matches_single_task_refinement(spark, configure):
    configure({settings.TREE_BINS: 2})
    features = np.zeros((120, N_FEATURES))
    features[:, 3] = np.random.default_rng(0).permutation(120)
    train_set = TrainingSet(make_model_input(spark, features, Y[:120]))
    forest = Forest(n_trees=2)
    single_task_predictions = collect_in_row_order(
        forest.predict(train_set, train_set.rows)
    )
    in_every_bag = (forest.draws(np.arange(120), np.arange(2)[:, None]) > 0).all(axis=0)
    assert (single_task_predictions == Y[:120])[in_every_bag].all()
    configure({settings.GROUP_ROWS: 36})
    assert (
        collect_in_row_order(forest.predict(train_set, train_set.rows))
        == single_task_predictions
    ).all()


def test_every_feature_gets_random_threshold_in_ten_billion_row_node():
    rng, n_trees = np.random.default_rng(0), 200
    negative_counts, positive_counts = (
        np.tile(
            rng.multinomial(n, np.full(N_BINS, 1 / N_BINS), N_FEATURES).ravel(), n_trees
        )
        for n in (3_000_000_001, 7_000_000_003)
    )
    slot, cell = np.divmod(np.arange(len(negative_counts)), HISTOGRAM_CELLS_PER_NODE)
    counts = to_table(
        make_records(
            CELL_COUNT_DTYPE,
            slot=slot,
            cell=cell,
            zeros=negative_counts,
            ones=positive_counts,
        )
    )
    roots = make_records(
        NODE_DTYPE, key=np.arange(n_trees) << NODE_BITS | 1, priority=np.inf
    )
    single_feature_specs = [
        ForestSpec(Forest(splitter="random", feature_share=0.1), n_trees)
    ]
    bin_values = np.tile(np.arange(N_BINS, dtype=float), (N_FEATURES, 1))
    wave = Wave(single_feature_specs, np.arange(n_trees), bin_values, 1, 1)
    splits = wave._choose_splits(roots, counts).to_pandas()
    assert (splits.gain >= 0).all() and splits.feature.nunique() == N_FEATURES
    assert (splits.left_weight + splits.right_weight == 10_000_000_004).all()


def test_shuffle_size_per_level_is_independent_of_row_count(
    spark, configure, monkeypatch
):
    configure({settings.BLOCK_ROWS: 500})
    original_fold, shuffled_dfs = Blocks.fold, []
    monkeypatch.setattr(
        Blocks,
        "fold",
        lambda *args: shuffled_dfs.append(original_fold(*args)) or shuffled_dfs[-1],
    )
    for n_rows in (4000, 40_000):
        train_set = TrainingSet(generate_rows(spark, n_rows, "id % 50", "id % 3 = 0"))
        replace(SINGLE_TREE, max_depth=1).splits(train_set)
    assert [counts_df.count() for counts_df in shuffled_dfs] == [
        2 * (50 + N_FEATURES - 1)
    ] * 2


def test_bootstrap_counts_are_poisson_and_independent():
    ids = np.arange(-100_000, 100_000)
    first, second = (
        bootstrap_counts(ids, sample, 0.6).astype(float) for sample in (1, 2)
    )
    assert (first.mean(), first.var()) == pytest.approx((0.6, 0.6), abs=0.01)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01
