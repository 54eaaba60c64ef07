"""Tests for tuned submissions, saved models, backtests and out-of-bag errors."""

from dataclasses import replace

import numpy as np
import pytest

from firsttry.models import matrix
from firsttry.models.catalog import TUNED_FOREST
from firsttry.models.matrix import with_unique_row_ids

SMALL_FOREST = replace(TUNED_FOREST, n_trees=20)


def compute_rmse(predictions, labels) -> float:
    return float(np.sqrt(np.mean((predictions - labels) ** 2)))


def test_duplicate_rows_get_unique_ids(spark, monkeypatch):
    monkeypatch.setattr(matrix, "COPIES_PER_TASK", 7)
    df = spark.range(60).selectExpr("greatest(id, 29) AS row_id", "1 AS label")
    result = with_unique_row_ids(df).toPandas()
    assert result.row_id.nunique() == 60
    assert sorted(result.source_id) == [29] * 29 + [*range(29, 60)]
