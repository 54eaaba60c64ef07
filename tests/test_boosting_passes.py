"""Tests for the cached rows that boosting scans on each training pass."""

from contextlib import closing

import numpy as np
import pyarrow as pa

from firsttry.models.binning import N_BINS, N_FEATURES
from firsttry.models.blocks import Blocks
from firsttry.models.records import make_records
from firsttry.models.training import BINNED_ROW_DTYPE, TrainingSet
from firsttry.models.trees import boosting
from firsttry.models.trees.splits import (
    SPLIT_DTYPE,
    TreeRouter,
    concat_sorted_by_key,
    make_root_stubs,
)
from firsttry.settings import BLOCK_ROWS
from tests.brute_force import make_noisy_dataset
from tests.support import make_model_input


def test_pass_uses_one_task_per_core_and_applies_all_score_updates(
    spark, configure, monkeypatch
):
    def make_binned_rows(ids):
        bins = ids[:, None] * np.arange(1, N_FEATURES + 1) % N_BINS
        return make_records(BINNED_ROW_DTYPE, row_id=ids, label=ids % 3 == 0, bins=bins)

    configure({BLOCK_ROWS: 10})
    monkeypatch.setattr(boosting, "SMALL_PARTITION_ROWS", 10)
    original_total, task_counts = Blocks.total, set()
    monkeypatch.setattr(
        Blocks,
        "total",
        lambda *args: task_counts.add(args[0].n_partitions) or original_total(*args),
    )
    n_cores = max(2, spark.sparkContext.defaultParallelism)
    rows = make_binned_rows(np.arange(240 * n_cores))
    ids_df = spark.range(len(rows)).toDF("row_id")
    blocks = Blocks.pack(
        ids_df,
        len(rows),
        BINNED_ROW_DTYPE,
        lambda batch: make_binned_rows(batch["row_id"].to_numpy()),
    )
    root_stub = make_root_stubs(np.zeros(1, int), 0.0, 0.0)
    values = np.arange(8.0).reshape(2, 4)
    router = TreeRouter(
        concat_sorted_by_key(
            root_stub, make_records(SPLIT_DTYPE, key=[1], feature=2, cut=99)
        )
    )
    score_delta = values[rows["label"], 2 + (rows["bins"][:, 2] > 99)]
    with closing(boosting.ScoredRows(blocks, 0.5)) as scored_rows:
        for n_trees in range(1, 6):
            scored_rows.add(boosting.ScoreUpdate(router, values), depth=3)
            histograms = scored_rows.histograms(
                root_stub, np.array([1]), lambda _, scores: (scores,)
            )
            expected = np.bincount(
                rows["bins"][:, 0], 0.5 + n_trees * score_delta, N_BINS
            )
            assert (histograms[0, 0, 0] == expected).all()
    assert blocks.n_partitions > n_cores and task_counts == {n_cores}


def test_small_input_uses_few_tasks_to_limit_overhead(spark, monkeypatch):
    original_total, task_counts = Blocks.total, []
    monkeypatch.setattr(
        Blocks,
        "total",
        lambda *args: task_counts.append(args[0].n_partitions) or original_total(*args),
    )
    ids_df = spark.range(200_000).toDF("row_id")
    blocks = Blocks.pack(
        ids_df,
        200_000,
        BINNED_ROW_DTYPE,
        lambda batch: np.zeros(len(batch), BINNED_ROW_DTYPE),
    )
    root_stub = make_root_stubs(np.zeros(1, int), 0.0, 0.0)
    with closing(boosting.ScoredRows(blocks, 0.5)) as scored_rows:
        histograms = scored_rows.histograms(
            root_stub, np.array([1]), lambda _, scores: (scores,)
        )
    assert histograms[0, 0, 0, 0] == 100_000 and task_counts == [2]


def test_large_blocks_use_single_row_arrow_batches_during_boosting(spark, monkeypatch):
    def get_batch_sizes() -> list[int]:
        blocks_df = spark.range(0, 3, 1, 1).selectExpr(
            "binary(repeat(string(id), 2000000)) AS block"
        )
        sizes_df = blocks_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n long",
        )
        return [row.n for row in sizes_df.collect()]

    original_total, observed_sizes = Blocks.total, []
    monkeypatch.setattr(
        Blocks,
        "total",
        lambda *args: observed_sizes.append(get_batch_sizes()) or original_total(*args),
    )
    train = TrainingSet(make_model_input(spark, *make_noisy_dataset(100)))
    boosting.GradientBoosting(n_trees=1, max_depth=1).predict(train, train.rows)
    assert observed_sizes == [[1, 1, 1]] and get_batch_sizes() == [3]


def test_large_block_histograms_are_chunked_and_exact():
    rng = np.random.default_rng(0)
    n_rows = 100_000
    chunk_sizes = []
    bins = rng.integers(0, N_BINS, (N_FEATURES, n_rows), dtype=np.uint8)
    scores = rng.integers(-64, 64, n_rows) / 64
    block = boosting._Columns(scores, np.zeros(n_rows, np.int8), bins).as_bytes()
    split = make_records(SPLIT_DTYPE, key=[1], feature=2, cut=49)
    router = TreeRouter(
        concat_sorted_by_key(make_root_stubs(np.zeros(1, int), 0.0, 0.0), split)
    )
    (histograms,) = boosting._compute_block_histograms(
        router,
        np.array([3]),
        lambda _, chunk: chunk_sizes.append(len(chunk)) or (chunk,),
        [],
        block,
    )
    assert np.array_equal(
        histograms,
        [np.bincount(column, scores * (bins[2] > 49), N_BINS) for column in bins],
    )
    assert max(chunk_sizes) < n_rows / 2
