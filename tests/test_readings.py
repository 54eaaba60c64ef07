"""Test deriving hyperparameter search candidates by pruning a single trained forest."""

import pytest
from firsttry.models.training import TrainingSet
from firsttry.models.trees import grove
from firsttry.models.trees.forest import Forest
from firsttry.models.trees.wave import ForestSpec
from tests.brute_force import make_noisy_dataset
from tests.support import make_model_input


@pytest.fixture(scope="module")
def rows(spark):
    return make_model_input(spark, *make_noisy_dataset(600))


def test_max_leaves_pruning_sorts_under_twice_the_retained_splits(rows, monkeypatch):
    train = TrainingSet(rows)
    capped_forest = Forest(n_trees=3, max_leaves=8, min_split_rows=20)
    expected = sorted(capped_forest.splits(train).collect())
    unpruned = grove.Grove.grow(
        train, [ForestSpec(Forest(), capped_forest.n_trees)], store=True
    )
    original, sorted_dfs = grove.running_totals, []
    monkeypatch.setattr(
        grove,
        "running_totals",
        lambda *args: sorted_dfs.append(args[0]) or original(*args),
    )
    assert sorted(unpruned.splits(capped_forest.pruning).collect()) == expected
    assert sorted_dfs[0].count() < 2 * len(expected)
