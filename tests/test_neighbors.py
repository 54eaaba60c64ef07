"""Tests that compare the nearest-neighbor join and its two models with brute-force search."""

from dataclasses import replace

import numpy as np
import pytest

from firsttry import settings
from firsttry.models import neighbor_search
from firsttry.models.draws import balanced_counts
from firsttry.models.neighbor_search import find_nearest_neighbors
from firsttry.models.neighbors import BaggedNeighbors
from firsttry.models.training import TrainingSet
from firsttry.plans.predictions import (
    APPROXIMATE_SEARCH_EFFORT,
    approx_nearest_neighbors,
    rows_to_predict,
    training_rows,
)
from tests.brute_force import sort_by_distance, make_noisy_dataset
from tests.support import collect_in_row_order, make_model_input


def make_skewed_points(n_rows: int, seed: int) -> np.ndarray:
    """Return an equal mix of identical points, grid points with many ties and heavy-tailed points."""
    rng = np.random.default_rng(seed)
    shape = (n_rows // 3, 12)
    heavy_tailed = rng.standard_cauchy(shape) * 10.0 ** np.arange(-6, 6)
    return rng.permutation(
        np.vstack([np.ones(shape), rng.integers(0, 2, shape), heavy_tailed])
    )


def get_neighbor_ids(neighbors_df, n_rows: int) -> np.ndarray:
    table = neighbors_df.toArrow().sort_by(
        [("row_id", "ascending"), ("place", "ascending")]
    )
    return table["neighbor_row_id"].to_numpy().reshape(n_rows, -1)


@pytest.mark.parametrize(
    "cell_rows, group_rows", [(4096, 1 << 18), (64, 40), (16, 1 << 18)]
)
def test_join_is_exact_regardless_of_partitioning(
    spark, configure, cell_rows, group_rows
):
    configure({settings.CELL_ROWS: cell_rows, settings.GROUP_ROWS: group_rows})
    train = make_skewed_points(1500, seed=0)
    queries = make_skewed_points(150, seed=1)
    input_dfs = [
        make_model_input(spark, points, np.zeros(len(points)))
        for points in (train, queries)
    ]
    expected = [sort_by_distance(train, query)[0][:12] for query in queries]
    assert (
        get_neighbor_ids(find_nearest_neighbors(*input_dfs, k=12), len(queries))
        == expected
    ).all()


def test_shuffle_size_grows_about_linearly_with_small_cell_directory(
    spark, configure, monkeypatch
):
    configure({settings.DIRECTORY_CELLS: 2, settings.GROUP_ROWS: 150})
    original_ask = neighbor_search._ask
    shuffled_row_counts = []

    def counting_ask(probes, cells, k):
        assert cells.groupBy("group").count().where("count > 150").isEmpty()
        shuffled_row_counts[-1] += probes.count() + cells.count()
        return original_ask(probes, cells, k)

    monkeypatch.setattr(neighbor_search, "_ask", counting_ask)
    for n_rows in (400, 1600):
        points = np.random.default_rng(0).random((2, n_rows, 12)) * 0.3 ** np.arange(12)
        shuffled_row_counts.append(0)
        neighbors_df = find_nearest_neighbors(
            *(make_model_input(spark, x, np.zeros(n_rows)) for x in points), k=3
        )
        expected = [sort_by_distance(points[0], query)[0][:3] for query in points[1]]
        assert (get_neighbor_ids(neighbors_df, n_rows) == expected).all()
    assert shuffled_row_counts[1] < 5 * shuffled_row_counts[0]


def test_approximate_job_returns_exact_distances_between_normalized_rows(
    spark, sample_tables
):
    train, test = (
        load_rows(spark, sample_tables, normalize=True).toPandas().set_index("row_id")
        for load_rows in (training_rows, rows_to_predict)
    )
    neighbors = approx_nearest_neighbors(spark, sample_tables).toPandas()
    assert len(test) >= 500 and len(
        neighbors.drop_duplicates(["row_id", "place"])
    ) == 5 * len(test)
    query_features, neighbor_features = map(
        np.stack,
        (test.features[neighbors.row_id], train.features[neighbors.neighbor_row_id]),
    )
    assert neighbors.distance.to_numpy() == pytest.approx(
        np.linalg.norm(query_features - neighbor_features, axis=1)
    )
    assert (
        train.label[neighbors.neighbor_row_id].to_numpy() == neighbors.neighbor_label
    ).all()
    points = np.stack(train.features)
    kth_distance = test.features.map(
        lambda query: np.sort(np.linalg.norm(points - query, axis=1))[4]
    )
    assert (
        np.mean(
            neighbors.distance <= kth_distance[neighbors.row_id].to_numpy() * (1 + 1e-9)
        )
        >= 0.9
    )


def test_returns_all_training_rows_when_fewer_than_k(spark):
    features, labels = make_noisy_dataset(10)
    df = make_model_input(spark, features, labels)
    neighbors_df = find_nearest_neighbors(df.where("row_id < 3"), df, k=5)
    assert (np.sort(get_neighbor_ids(neighbors_df, 10)) == [0, 1, 2]).all()


def test_approximate_join_has_90_percent_recall_and_bounded_distance_error(
    spark, configure
):
    configure({settings.CELL_ROWS: 128})
    (train, labels), (queries, _) = make_noisy_dataset(4000), make_noisy_dataset(
        200, seed=1
    )
    input_dfs = make_model_input(spark, train, labels), make_model_input(
        spark, queries, labels[:200]
    )
    ids = get_neighbor_ids(
        find_nearest_neighbors(*input_dfs, 5, APPROXIMATE_SEARCH_EFFORT), len(queries)
    )
    approx_distances = np.linalg.norm(train[ids] - queries[:, None], axis=2)
    exact_distances = np.sqrt(
        [sort_by_distance(train, query)[1][:5] for query in queries]
    )
    assert np.mean(approx_distances <= exact_distances[:, -1:] + 1e-9) >= 0.9
    assert (approx_distances <= exact_distances / APPROXIMATE_SEARCH_EFFORT).all()


@pytest.mark.parametrize("spare_rows", [27, 0])
def test_bagging_matches_brute_force_search_per_bag(spark, spare_rows):
    (train, labels), (queries, _) = make_noisy_dataset(300), make_noisy_dataset(
        40, seed=1
    )
    estimator = replace(BaggedNeighbors(), n_bags=20, spare_rows=spare_rows)
    ids, bag_predictions = np.arange(len(train)), []
    for bag in range(estimator.n_bags):
        sampled_ids = ids.repeat(
            balanced_counts(ids, bag, estimator.n_bags, estimator.seed)
        )
        bag_predictions.append(
            [
                labels[sampled_ids][
                    sort_by_distance(train[sampled_ids], q)[0][:5]
                ].mean()
                for q in queries
            ]
        )
    train_set = TrainingSet(make_model_input(spark, train, labels))
    result = estimator.predict(train_set, make_model_input(spark, queries, labels[:40]))
    assert collect_in_row_order(result) == pytest.approx(
        np.mean(bag_predictions, axis=0)
    )


def test_bagging_approximates_bootstrap_expectation(spark):
    (train, labels), (queries, _) = make_noisy_dataset(300), make_noisy_dataset(
        100, seed=1
    )
    samples = np.random.default_rng(0).integers(0, len(train), (20_000, len(train)))
    nearest_ranks = np.sort(samples)[:, :5]
    expected = [
        labels[sort_by_distance(train, query)[0]][nearest_ranks].mean()
        for query in queries
    ]
    train_set = TrainingSet(make_model_input(spark, train, labels))
    result = BaggedNeighbors().predict(
        train_set, make_model_input(spark, queries, labels[:100])
    )
    assert np.abs(collect_in_row_order(result) - expected).mean() < 0.012
