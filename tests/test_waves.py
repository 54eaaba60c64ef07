"""Test optimizations that skip work when training a forest in waves (batches of trees)."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firsttry import settings
from firsttry.models.blocks import Blocks
from firsttry.models.training import TrainingSet
from firsttry.models.trees import grove, wave
from firsttry.models.trees.forest import Forest
from firsttry.models.trees.wave import ForestSpec
from tests.brute_force import make_noisy_dataset
from tests.support import make_model_input


@pytest.fixture(scope="module")
def train(spark):
    return TrainingSet(make_model_input(spark, *make_noisy_dataset(600)))


@pytest.mark.parametrize("share, stops_early", [(0.5, True), (50, False)])
def test_later_wave_stops_early_only_if_no_splits_are_lost(
    train, configure, monkeypatch, share, stops_early
):
    forest = Forest(n_trees=4, max_leaves=20)
    expected = sorted(forest.splits(train).collect())
    configure({settings.OPEN_NODES: 2})
    monkeypatch.setattr(grove, "FLOOR_SHARE", share)
    trained = grove.Grove.grow(train, [ForestSpec(forest, forest.n_trees)], store=True)
    assert [entry.wave.floor > 0 for entry in trained.waves] == [False, stops_early]
    assert sorted(trained.splits(forest.pruning).collect()) == expected


def test_non_root_levels_aggregate_at_most_half_of_rows(train, configure, monkeypatch):
    forest = Forest(n_trees=3, max_depth=3)
    expected = forest.fit(train).splits
    configure({settings.BRANCH_ROWS: 100})
    original_fold, levels = Blocks.fold, []
    monkeypatch.setattr(
        Blocks,
        "fold",
        lambda *args: levels[-1].append(original_fold(*args)) or levels[-1][-1],
    )
    repartition = Blocks.in_partitions_of
    monkeypatch.setattr(
        Blocks,
        "in_partitions_of",
        lambda *args: levels.append([]) or repartition(*args),
    )
    assert np.array_equal(forest.fit(train).splits, expected)
    row_count = F.sum(col("zeros") + col("ones"))
    root_count, *non_root_counts = (
        sum(df.agg(row_count).first()[0] for df in level) for level in levels
    )
    assert len(non_root_counts) == 2 and max(non_root_counts) <= root_count / 2


def test_all_waves_share_data_passes_for_top_levels(train, configure, monkeypatch):
    forest = Forest(n_trees=3, max_depth=2)
    expected = sorted(forest.splits(train).collect())
    configure({settings.WAVE_ROWS: 1})
    repartition, passes = Blocks.in_partitions_of, []
    monkeypatch.setattr(
        Blocks,
        "in_partitions_of",
        lambda *args: passes.append(args) or repartition(*args),
    )
    trained = grove.Grove.grow(train, [ForestSpec(forest, forest.n_trees)], store=True)
    assert (len(trained.waves), len(passes)) == (3, 1)
    assert sorted(trained.splits(forest.pruning).collect()) == expected


def test_pilot_trees_set_stopping_threshold_and_only_incomplete_trees_are_retrained(
    train, monkeypatch
):
    forest = Forest(n_trees=40, max_leaves=20)
    expected = sorted(forest.splits(train).collect())
    monkeypatch.setattr(grove, "WORKING_ROWS", 1)
    monkeypatch.setattr(grove, "FLOOR_SHARE", 1.05)
    trained = grove.Grove.grow(train, [ForestSpec(forest, forest.n_trees)], store=True)
    pilot, early_stopped, retrained = (entry.wave for entry in trained.waves)
    assert (
        len(pilot.trees) == grove.PILOT_TREES
        and early_stopped.floor > retrained.floor == 0
    )
    assert sorted([*pilot.trees, *early_stopped.trees, *retrained.trees]) == list(
        range(40)
    )
    assert sorted(trained.splits(forest.pruning).collect()) == expected


def test_unpruned_branches_use_multiple_partitions_per_core(spark, train, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(wave, "LEAST_TASK_ROWS", 200)
    (trained_wave,) = grove.Grove.grow(
        train, [ForestSpec(Forest(), n_cores)], store=False
    ).waves
    assert trained_wave.branches.rdd.getNumPartitions() >= 2 * n_cores
