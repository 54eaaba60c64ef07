"""Running totals and row numbers that scale to groups of any size.

A standard window sorts each group in a single task. These operators range-partition the rows
instead, spreading a large group across many partitions. Each partition is aggregated independently,
and only the per-partition subtotals are propagated between partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from firsttry.operators.frames import join_null_safe
from firsttry.operators.lookup import join_lookup_tables
from firsttry.workspace import checkpointed


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive running total and a group total for each named weight.

    ``<name>_before`` sums the weight over the preceding rows of the same group, and ``<name>_total``
    over the whole group. Weights must not be null, and ``order`` must be unique within each group,
    so aggregate ties first.
    """
    partition_keys = [*keys, "_slice"]
    # Range bounds are sampled; checkpoint so that both consumers below see the same partitioning.
    partitioned_df = checkpointed(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_window = Window.partitionBy(*partition_keys)
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name, weight in weights.items():
        totals[f"{name}_before"] = F.sum(weight).over(running_window) - weight
        totals[f"{name}_total"] = F.sum(weight).over(partition_window)
    if partitioned_df.rdd.getNumPartitions() <= 1:
        return partitioned_df.withColumns(totals).drop("_slice")
    for name in weights:
        totals[f"{name}_before"] += coalesce(f"{name}_before", lit(0))
        totals[f"{name}_total"] = coalesce(f"{name}_total", totals[f"{name}_total"])
    # Safe to broadcast: only a partition's first and last groups can cross its boundaries, so
    # there are at most two rows per partition.
    offsets_df = broadcast(_compute_partition_offsets(partitioned_df, keys, weights))
    return (
        join_null_safe(partitioned_df, offsets_df, partition_keys, "left")
        .withColumns(totals)
        .drop("_slice")
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Sum the weights over preceding partitions and over all partitions, for multi-partition groups."""
    subtotals_df = partitioned_df.groupBy(*keys, "_slice").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("_slice")
    return (
        subtotals_df.select(
            *keys,
            "_slice",
            count("*").over(group_window).alias("_slices"),
            *(
                (F.sum(name).over(running_window) - col(name)).alias(f"{name}_before")
                for name in weights
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in weights
            ),
        )
        .where(col("_slices") > 1)
        .drop("_slices")
    )


def with_group_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the ``group_size``.

    Rows are shuffled once into sorted range partitions and numbered within each partition. A lookup
    table with one offset per group and partition converts those numbers to group positions.
    """
    partitioned_df = checkpointed(
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_piece", struct(*keys, spark_partition_id().alias("_slice")))
        .withColumn("_serial", monotonically_increasing_id())
    )
    group_window = Window.partitionBy(lit(0), *(col("_piece")[key] for key in keys))
    cumulative_count = F.sum("n_rows").over(group_window.orderBy("first"))
    offsets_df = (
        partitioned_df.groupBy("_piece")
        .agg(count("*").alias("n_rows"), F.min("_serial").alias("first"))
        .select(
            "_piece",
            (cumulative_count - col("n_rows") - col("first")).alias("_shift"),
            F.sum("n_rows").over(group_window).alias("group_size"),
        )
    )
    if keys:
        joined_df = join_lookup_tables(partitioned_df, {"_piece": offsets_df})
    else:
        joined_df = partitioned_df.join(broadcast(offsets_df), "_piece")
    position = (col("_serial") + col("_shift")).alias("position")
    return joined_df.select(*rows.columns, position, "group_size")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based rank in ``place``.

    For ``n`` up to 1000, Spark also applies the limit before the shuffle, so a large group shuffles
    only ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= n)
