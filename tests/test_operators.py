"""Test the DataFrame operators against brute-force references on skewed data."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id
from firsttry.operators.frames import create_local_df
from firsttry.operators.histogram import STEP_DURATION_HISTOGRAM, Histogram
from firsttry.operators.lookup import choose_join_strategies, join_lookup_tables
from firsttry.operators.ordering import (
    with_group_position,
    running_totals,
    top_n_per_group,
)
from firsttry.operators.quantiles import (
    exact_quantiles,
    compute_average_ranks,
    summarize,
    value_counts,
)
from firsttry.operators.tiles import cogroup_in_tiles
from tests.support import physical_plan


@pytest.fixture
def skewed(spark):
    """Return (key, id, value) rows as a list and a DataFrame; over half have the key ``hot``."""
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None, "", "cold", "warm"]
    rows = [(rng.choice(keys), i, rng.randrange(-40, 40) / 4) for i in range(900)]
    rows.append(("single", 900, 3.0))
    df = create_local_df(spark, rows, "key string, id bigint, value double")
    return rows, df.repartition(6, "id")


def test_running_totals_accumulate_across_partitions(skewed, as_if_large):
    rows, df = skewed
    result = running_totals(df, ["key"], [desc("id")], {"sum": col("value")}).collect()
    assert len(result) == len(rows)
    for row in result:
        group = [(i, value) for key, i, value in rows if key == row.key]
        assert row.sum_before == sum(value for i, value in group if i > row.id)
        assert row.sum_total == sum(value for _, value in group)


def test_global_row_numbering_uses_multiple_partitions(skewed, as_if_large):
    rows, df = skewed
    result = (
        with_group_position(df, [], ["id"])
        .withColumn("part", spark_partition_id())
        .collect()
    )
    assert all(row.position == row.id and row.group_size == len(rows) for row in result)
    assert max(Counter(row.part for row in result).values()) < len(rows) / 2


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbering_adds_no_shuffle_after_partitioning(skewed, configure, keys):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows, df = skewed
    result = with_group_position(df, keys, ["id"])
    assert "Exchange" not in physical_plan(result).partition("BroadcastExchange")[0]
    for row in result.collect():
        group = [i for key, i, _ in rows if not keys or key == row.key]
        assert (row.position, row.group_size) == (group.index(row.id), len(group))


def test_quantiles_and_summary_stats_match_numpy(skewed, as_if_large):
    rows, df = skewed
    probabilities = {"least": 0.0, "tenth": 0.1, "most": 1.0}
    counts_df = value_counts(df, ["key"], col("value"))
    for key, n_values, *quantiles in exact_quantiles(
        counts_df, ["key"], probabilities
    ).collect():
        values = [value for k, _, value in rows if k == key]
        assert n_values == len(values)
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )
    for row in summarize(counts_df, ["key"]).collect():
        values = [value for k, _, value in rows if k == row.key]
        assert (row.mean, row.q50) == pytest.approx(
            (np.mean(values), np.median(values))
        )
        assert row.std == (
            pytest.approx(np.std(values, ddof=1)) if len(values) > 1 else None
        )


def test_ties_get_average_rank(spark):
    df = create_local_df(spark, [(5.0,), (1.0,), (5.0,), (9.0,)], "x double")
    assert dict(compute_average_ranks(df, "x").collect()) == {
        1.0: 1.0,
        5.0: 2.5,
        9.0: 4.0,
    }


def test_histogram_includes_upper_bound_and_empty_bins(spark):
    values = [0.0, 10.0, 25.0, 99.0, 100.0, 150.0, -0.1, None, float("nan")]
    histogram = Histogram(0, 100, 4)
    df = create_local_df(spark, [(v,) for v in values], "x double")
    result = (
        histogram.distribution(histogram.count(df, [], "x"), [])
        .orderBy("bin")
        .collect()
    )
    assert [row.n_rows for row in result] == [2, 1, 0, 2]
    assert sum(row.density * 25 for row in result) == pytest.approx(1)
    assert [row.cdf for row in result] == pytest.approx([0.4, 0.6, 0.6, 1.0])


def test_values_just_below_bin_edge_fall_in_lower_bin(spark):
    df = create_local_df(
        spark, [(math.nextafter(edge, 0),) for edge in range(1, 101)], "x double"
    )
    assert sorted(STEP_DURATION_HISTOGRAM.count(df, [], "x").collect()) == [
        (n, 1) for n in range(100)
    ]


def test_top_n_applies_limit_before_shuffle(skewed):
    plan = physical_plan(top_n_per_group(skewed[1], ["key"], ["id"], 2))
    assert "WindowGroupLimit" in plan and "2, Partial" in plan


def test_small_lookup_table_is_broadcast(spark, skewed):
    lookup_df = create_local_df(spark, [("hot", 1), (None, 2)], "key string, code int")
    joined_df = join_lookup_tables(skewed[1], {"key": lookup_df})
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert all(
        row.code == {"hot": 1, None: 2}.get(row.key) for row in joined_df.collect()
    )


def test_large_lookup_join_salts_hot_key(spark, skewed, as_if_large):
    rows, df = skewed
    lookup_df = create_local_df(
        spark, [("hot", 1), (None, 2), ("", 3)], "key string, code int"
    )
    strategy = choose_join_strategies(df, {"key": lookup_df})["key"]
    joined_df = strategy.join(df, lookup_df).withColumn("part", spark_partition_id())
    result = joined_df.collect()
    assert "Broadcast" not in physical_plan(joined_df)
    assert sorted(row.id for row in result) == list(range(len(rows)))
    assert all(row.code == {"hot": 1, None: 2, "": 3}.get(row.key) for row in result)
    assert len({row.part for row in result if row.key == "hot"}) > 2


def test_tiled_cogroup_covers_each_pair_exactly_once(spark):
    left_df = spark.range(60).withColumn("group", col("id") % 2)
    right_df = spark.range(40).withColumn("group", col("id") % 2)
    tiling_df = create_local_df(
        spark, [(0, 3, 4)], "group bigint, left_parts int, right_parts int"
    )

    def count_pairs(key, left_rows, right_rows):
        return pa.table(
            {"group": [key[0].as_py()], "pairs": [len(left_rows) * len(right_rows)]}
        )

    tiles = cogroup_in_tiles(left_df, right_df, tiling_df, "id", "id")
    result = tiles.applyInArrow(count_pairs, "group bigint, pairs bigint").collect()
    assert Counter(row.group for row in result) == {0: 12, 1: 1}
    assert [sum(row.pairs for row in result if row.group == g) for g in (0, 1)] == [
        600,
        600,
    ]
