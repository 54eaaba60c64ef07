"""Tests for the neural network's training passes."""

import numpy as np
import pytest

from firsttry.models.blocks import Blocks
from firsttry.models.network import NeuralNetwork
from firsttry.models.training import TrainingSet
from firsttry.settings import BLOCK_ROWS
from tests.brute_force import make_noisy_dataset
from tests.support import collect_in_row_order, make_model_input


@pytest.mark.filterwarnings("ignore:The loss still fell")
def test_coalescing_small_partitions_does_not_change_predictions(
    spark, configure, monkeypatch
):
    configure({BLOCK_ROWS: 10})
    train = TrainingSet(make_model_input(spark, *make_noisy_dataset(600)))
    network = NeuralNetwork(max_epochs=2)
    original_total, task_counts = Blocks.total, []
    monkeypatch.setattr(
        Blocks,
        "total",
        lambda *args: task_counts.append(args[0].n_partitions) or original_total(*args),
    )
    coalesced_predictions = collect_in_row_order(network.predict(train, train.rows))
    assert task_counts == [2, 2] and train.scaled_blocks.n_partitions > 2
    monkeypatch.setattr(Blocks, "in_partitions_of", lambda blocks, _: blocks)
    assert coalesced_predictions == pytest.approx(
        collect_in_row_order(network.predict(train, train.rows)), abs=1e-12
    )
