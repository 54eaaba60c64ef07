"""Tests that results are unchanged when executors lose cached blocks and shuffle files."""

import numpy as np
import pytest

from firsttry.models.blocks import Blocks
from firsttry.models.training import TrainingSet
from firsttry.models.trees import boosting
from firsttry.models.trees.boosting import GradientBoosting
from firsttry.operators.ordering import with_group_position
from tests.brute_force import make_noisy_dataset
from tests.support import collect_in_row_order, make_model_input


@pytest.fixture
def lose_executor_data(spark):
    """Return a function that drops all cached blocks and any shuffle output from this test."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_shuffle_id = jvm_context.newShuffleId()

    def drop_executor_data():
        tracker = jvm_context.env().mapOutputTracker()
        for shuffle_id in range(first_shuffle_id, jvm_context.newShuffleId()):
            if tracker.containsShuffle(shuffle_id):
                tracker.unregisterAllMapAndMergeOutput(shuffle_id)
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            jvm_context.env().blockManager().master().removeRdd(rdd_id, True)

    return drop_executor_data


def test_row_numbers_are_stable_after_executor_loss_with_nondeterministic_input(
    spark, lose_executor_data, as_if_large
):
    nondeterministic_expr = "reflect('java.util.UUID', 'randomUUID') AS name"
    result = with_group_position(
        spark.range(2000).selectExpr("id AS row_id", nondeterministic_expr),
        [],
        ["name"],
    )
    positions_before = collect_in_row_order(result, "position")
    lose_executor_data()
    assert (collect_in_row_order(result, "position") == positions_before).all()
    assert (np.sort(positions_before) == np.arange(2000)).all()


def test_boosting_recovers_from_executor_loss_before_every_pass(
    spark, lose_executor_data, monkeypatch
):
    train = TrainingSet(make_model_input(spark, *make_noisy_dataset(400)))
    estimator = GradientBoosting(n_trees=5)
    expected = collect_in_row_order(estimator.predict(train, train.rows), "probability")
    original_total = Blocks.total

    def total_after_executor_loss(blocks, aggregate_fn):
        lose_executor_data()
        return original_total(blocks, aggregate_fn)

    monkeypatch.setattr(Blocks, "total", total_after_executor_loss)
    monkeypatch.setattr(boosting, "PENDING_LEVELS_IF_SMALL", 4)
    assert (
        collect_in_row_order(estimator.predict(train, train.rows), "probability")
        == expected
    ).all()
