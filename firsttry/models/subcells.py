"""Recursive splitting of oversized neighbor search cells by feature value.

The cell index held by every task has a bounded size, so on large inputs its cells become too big
for one task. They are bisected until they fit. Each level of splits is a distributed table that
rows and probes are joined to; a probe only descends into the subcells within its search radius.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from firsttry.models.binning import N_FEATURES
from firsttry.operators.frames import union_all
from firsttry.operators.lookup import join_lookup_tables
from firsttry.workspace import checkpointed


class Subcells:
    """Reassigns ``rows`` to cells (``group``) of at most ``max_rows`` distinct rows."""

    def __init__(self, rows: DataFrame, largest_cell_size: int, max_rows: int):
        self._levels, unsplit_dfs = [], []
        while (
            largest_cell_size > max_rows
            and not (splits := _compute_cell_splits(rows, max_rows)).isEmpty()
        ):
            joined = join_lookup_tables(rows, {"group": splits})
            unsplit_dfs.append(joined.where(col("axis").isNull()).select(*rows.columns))
            split_rows = checkpointed(
                joined.dropna(subset="axis").withColumn("half", _subcell_id())
            )
            boxes = (
                split_rows.groupBy("group", "half")
                .agg(*bounding_box_aggs())
                .groupBy("group")
            )
            boxes = boxes.agg(
                collect_list(struct("half", "low", "high")).alias("boxes")
            )
            self._levels.append(checkpointed(splits.join(boxes, "group")))
            rows = split_rows.withColumn("group", col("half")).select(*rows.columns)
        self.rows = union_all([*unsplit_dfs, rows])

    def locate(self, probes: DataFrame) -> DataFrame:
        """Reassign each probe from its top-level cell to the subcell that contains its point."""
        return self._descend(probes, coalesce(_subcell_id(), "group"))

    def within_reach(self, probes: DataFrame) -> DataFrame:
        """Replicate each probe to every subcell of its cell within squared distance ``reach``."""
        nearby_boxes = F.filter("boxes", lambda box: _gap(box) <= col("reach"))
        return self._descend(
            probes, explode(coalesce(nearby_boxes["half"], array("group")))
        )

    def _descend(self, probes: DataFrame, next_group: Column) -> DataFrame:
        for level in self._levels:
            routed = join_lookup_tables(
                checkpointed(probes), {"group": level}
            ).withColumn("next", next_group)
            probes = routed.withColumn("group", col("next")).select(*probes.columns)
        return probes


def bounding_box_aggs() -> list[Column]:
    """Return aggregates for the per-feature minimum (``low``) and maximum (``high``)."""
    return [_agg_per_feature(F.min).alias("low"), _agg_per_feature(F.max).alias("high")]


def _agg_per_feature(agg_fn) -> Column:
    return array(*(agg_fn(col("features")[i]) for i in range(N_FEATURES)))


def _compute_cell_splits(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return each oversized cell's highest-variance ``axis``, with its median and maximum."""
    stddevs = _agg_per_feature(lambda x: when(F.min(x) < F.max(x), stddev_pop(x)))
    split_axes = (
        rows.groupBy("group")
        .agg(count("*").alias("n_rows"), stddevs.alias("spread"))
        .where((col("n_rows") > max_rows) & array_max("spread").isNotNull())
        .selectExpr(
            "group", "int(array_position(spread, array_max(spread)) - 1) AS axis"
        )
    )
    value = get("features", "axis")
    oversized = join_lookup_tables(rows, {"group": checkpointed(split_axes)}).dropna(
        subset="axis"
    )
    median = percentile_approx(value, 0.5, 100).alias("median")
    max_value = F.max(value).alias("top")
    return checkpointed(oversized.groupBy("group", "axis").agg(median, max_value))


def _subcell_id() -> Column:
    """Return the ID of the subcell that contains the point, or null if its cell is not split."""
    value = get("features", "axis")
    is_upper = (value > col("median")) | (value >= col("top"))
    return when(is_upper.isNotNull(), xxhash64("group", is_upper))


def _gap(box: Column) -> Column:
    """Return the squared distance to a bounding box, summed in the same order as row distances."""
    point = col("features")
    axis_distances = (
        greatest(box["low"][i] - point[i], point[i] - box["high"][i], lit(0.0))
        for i in range(N_FEATURES)
    )
    return reduce(operator.add, (distance * distance for distance in axis_distances))
