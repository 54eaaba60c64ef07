"""Cluster candidate groups into connected components without materializing all document pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from firsttry.llm.scratch import ScratchSpace, compact_partitions

TILE_KEYS = ("group", "tile_row", "tile_column")


def assign_tiles(members: DataFrame, capacity: int, scratch: ScratchSpace) -> DataFrame:
    """Partition groups into tiles so each probe-member pair in a group occurs in exactly one tile.

    ``members`` has ``group``, ``doc_id``, ``is_probe`` and ``load``. Each tile is identified by
    ``TILE_KEYS`` and has a load of at most roughly ``capacity`` per side. In the result,
    ``is_probe`` indicates the side; a probe is also a member, so it appears on both sides.
    """
    grid_sizes = members.groupBy("group").agg(
        ceil(F.sum(when(col("is_probe"), col("load"))) / capacity).alias("n_rows"),
        ceil(F.sum("load") / capacity).alias("n_columns"),
    )
    members_with_grid = members.join(
        scratch.summary(grid_sizes.where(col("n_rows") > 0)), "group"
    )
    probe_row = pmod(xxhash64("doc_id"), col("n_rows"))
    member_column = pmod(xxhash64("doc_id"), col("n_columns"))
    # Negative indices replicate a member down its column; the rest replicate a probe along its row.
    last_replica_index = when(col("is_probe"), col("n_columns")).otherwise(0) - 1
    replica_index = col("copy")
    return (
        members_with_grid.withColumn(
            "copy", explode(sequence(-col("n_rows"), last_replica_index))
        )
        .withColumns(
            {
                "is_probe": replica_index >= 0,
                "tile_row": when(replica_index >= 0, probe_row).otherwise(
                    -replica_index - 1
                ),
                "tile_column": when(replica_index >= 0, replica_index).otherwise(
                    member_column
                ),
            }
        )
        .drop("copy", "n_rows", "n_columns", "load")
    )


def label_tile_components(
    probes: np.ndarray, members: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each probe and member of a tile with the minimum id reachable through ``adjacency``."""
    sentinel = np.iinfo(np.int64).max
    while True:
        members = np.minimum(
            members,
            np.where(adjacency, probes[:, None], sentinel).min(0, initial=sentinel),
        )
        updated_probes = np.minimum(
            probes, np.where(adjacency, members, sentinel).min(1, initial=sentinel)
        )
        if np.array_equal(updated_probes, probes):
            return probes, members
        probes = updated_probes


def connected_components(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``doc_id`` to ``class_id``, the minimum id in its component. Roots are omitted.

    ``links`` has ``doc_id`` and ``other_id``. Alternates large-star and small-star steps (Kiveris
    et al. 2014), so even long chains converge in a few iterations.
    """
    edges = links.where(col("doc_id") != col("other_id")).select(
        greatest("doc_id", "other_id").alias("child"),
        least("doc_id", "other_id").alias("parent"),
    )
    edges = scratch.summary(edges.distinct())
    while not _is_star_forest(edges):
        min_parents = scratch.summary(
            _min_parents(edges).withColumnRenamed("child", "parent")
        )
        large_star = edges.join(min_parents, "parent", "left").select(
            "child", coalesce("lowest", "parent").alias("parent")
        )
        new_child = when(col("parent") == col("lowest"), col("child"))
        small_star = large_star.join(_min_parents(large_star), "child").select(
            new_child.otherwise(col("parent")).alias("child"),
            col("lowest").alias("parent"),
        )
        previous_edges = edges
        edges = scratch.summary(small_star.distinct())
        scratch.drop(previous_edges, min_parents)
    return edges.toDF("doc_id", "class_id")


def with_class_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``class_id`` to ``df``, defaulting to ``doc_id`` for documents not in ``components``."""
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return (
        compact_partitions(nodes.where((col("is_child") == 1) & (col("n") > 1))).count()
        == 0
    )
