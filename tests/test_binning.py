"""Tests for binning high-cardinality features."""

import numpy as np
import pytest

from firsttry.models import binning
from firsttry.models.binning import N_FEATURES, fit_bins
from firsttry.settings import GROUP_ROWS
from tests.support import make_model_input


@pytest.mark.parametrize("range_rows", [GROUP_ROWS.default, 200])
def test_bins_are_exact_and_values_are_batched_into_arrays(
    spark, configure, monkeypatch, range_rows
):
    configure({GROUP_ROWS: range_rows})
    features = np.random.default_rng(0).normal(size=(2000, N_FEATURES))
    features[:, 0], features[:, 1], features[:900, 2] = 7, features[:, 1].round(), 0.5
    original_checkpointed = binning.checkpointed
    checkpoints = []
    monkeypatch.setattr(
        binning,
        "checkpointed",
        lambda df: checkpoints.append(original_checkpointed(df)) or checkpoints[-1],
    )
    bins = fit_bins(
        make_model_input(spark, features, np.zeros(len(features))).repartition(3), 64
    )
    for column, actual_bins in zip(features.T, bins.apply(features).T):
        _, rank, counts = np.unique(column, return_inverse=True, return_counts=True)
        quantile_sums = (counts.cumsum() - counts)[rank] / len(column) + rank / len(
            counts
        )
        assert (actual_bins == np.floor(quantile_sums / 2 * 64)).all()
    assert checkpoints[0].count() < 20 * N_FEATURES
