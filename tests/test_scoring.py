"""Test scoring large inputs with a size-limited forest."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from firsttry import settings
from firsttry.functions.sampling import poisson_cdf
from firsttry.models import draws
from firsttry.models.training import TrainingSet, repartition_for_scoring
from firsttry.models.trees.forest import Forest
from firsttry.models.trees.grove import Grove
from firsttry.models.trees.wave import ForestSpec, Wave
from firsttry.schema import FEATURES
from firsttry.streaming.scoring import stream_score_saved_model
from tests.brute_force import make_noisy_dataset
from tests.support import collect_in_row_order, make_model_input, write_tables


@pytest.mark.parametrize("share", [0.5, 1.0, 4.0])
def test_bootstrap_counts_are_exact_and_mostly_use_lookup_table(monkeypatch, share):
    ids = np.arange(-100_000, 100_000)
    samples = np.arange(3)[:, None]
    expected = np.searchsorted(poisson_cdf(share), draws.uniform(ids, samples), "right")
    original_fraction = draws._fraction
    fallback_sizes = []
    monkeypatch.setattr(
        draws,
        "_fraction",
        lambda x: fallback_sizes.append(x.size) or original_fraction(x),
    )
    assert np.array_equal(draws.bootstrap_counts(ids, samples, share), expected)
    assert 0 < sum(fallback_sizes) < expected.size / 1000


def test_repartition_for_scoring_bounds_partition_size(spark, configure):
    configure({settings.GROUP_ROWS: 500})
    df = repartition_for_scoring(spark.range(0, 9000, 1, 1).toDF("row_id"), 9000)
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 600


def test_streaming_scoring_bounds_partition_size(spark, configure, tmp_path):
    model = Forest(n_trees=2, max_depth=2).fit(
        TrainingSet(make_model_input(spark, *make_noisy_dataset(100)))
    )
    model.save(spark, f"{tmp_path}/out/model")
    rows = [{"row_id": i, **dict.fromkeys(FEATURES, 1)} for i in range(2000)]
    configure({settings.GROUP_ROWS: 500})
    tables = write_tables(tmp_path / "in", feature_test=rows)
    scored_df = stream_score_saved_model(spark, tables, f"{tmp_path}/out")
    assert scored_df.where("prediction IS NOT NULL").count() == len(rows)
    files = (tmp_path / "out/table").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 600


def test_forest_with_max_leaves_predicts_without_per_tree_shuffle(spark, monkeypatch):
    train = TrainingSet(make_model_input(spark, *make_noisy_dataset(600)))
    forest = Forest(n_trees=7, max_leaves=30)
    grove = Grove.grow(train, [ForestSpec(forest, forest.n_trees)], store=True)
    shuffled_df = grove.predict(train.blocks_to_score(train.rows), [forest.pruning])
    expected = collect_in_row_order(
        shuffled_df.selectExpr("row_id", "predictions[0] AS prediction")
    )
    monkeypatch.delattr(Wave, "leaf_values")
    assert np.array_equal(
        collect_in_row_order(forest.predict(train, train.rows)), expected
    )
