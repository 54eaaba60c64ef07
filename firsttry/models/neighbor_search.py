"""An exact k-nearest-neighbor join that avoids a cross join.

Training rows are partitioned into small cells of feature space. Each query row is first cogrouped
with one nearby cell, its home cell, which gives an upper bound on the distance to its k-th
neighbor. It is then cogrouped with the other cells within that distance. Only a bounded-size cell
directory is sent to every task; ``subcells`` further splits any cells that are still too large.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    inline,
    lit,
    size,
    xxhash64,
)

from firsttry.models.boxes import BoundingBoxes, Partition, squared_norm
from firsttry.models.records import to_feature_matrix, find_run_starts
from firsttry.models.subcells import Subcells, bounding_box_aggs
from firsttry.operators.ordering import top_n_per_group
from firsttry.operators.tiles import cogroup_in_tiles
from firsttry.settings import CELL_ROWS, DIRECTORY_CELLS, GROUP_ROWS
from firsttry.workspace import checkpointed, ship_package

# Cell boundaries are chosen from a sample. They affect only partitioning, not the result.
SAMPLE_ROWS_PER_CELL = 16

LEAF_ROWS = 128
PROBE_BATCH_SIZE = 4096

# A probe queries one cell (``group``) for the rows within a squared search radius (``reach``).
PROBE_SCHEMA = "group bigint, row_id bigint, features array<double>, reach double"
PROBE_RESULT_SCHEMA = (
    f"{PROBE_SCHEMA}, "
    "found array<struct<neighbor_row_id: bigint, neighbor_label: int, squared_distance: double>>"
)


def find_nearest_neighbors(
    train: DataFrame, rows: DataFrame, k: int, radius_factor: float = 1.0
) -> DataFrame:
    """Find the ``k`` nearest training rows for each of ``rows``, or all if there are fewer.

    Returns ``row_id``, ``neighbor_row_id``, ``neighbor_label``, ``squared_distance`` and the
    1-based rank ``place``. Ties are broken by the smaller training ``row_id``. With
    ``radius_factor`` below 1 the search is approximate: cells other than the home cell are searched
    only within that fraction of the exact search radius.
    """
    ship_package(train.sparkSession)
    max_group_rows = GROUP_ROWS.value(train.sparkSession)
    partitioned_train, boxes = _partition_into_cells(train, k)
    cells = Subcells(
        partitioned_train, boxes.count[boxes.left == 0].max(), max_group_rows
    )

    def build_home_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_probe_batch(
                batch, *boxes.home(to_feature_matrix(batch["features"]), k)
            )

    def build_nearby_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach_scale = np.where(
                batch["n_found"].to_numpy() == k, radius_factor**2, 1
            )
            reach = batch["reach"].to_numpy()
            query_idx, cell_ids = boxes.within(
                to_feature_matrix(batch["features"]), reach * reach_scale
            )
            probes = _build_probe_batch(
                batch.take(query_idx), cell_ids, reach[query_idx]
            )
            yield probes.append_column("home", batch["group"].take(query_idx))

    home_probes = cells.locate(rows.mapInArrow(build_home_probes, PROBE_SCHEMA))
    home_results = checkpointed(_ask(home_probes, cells.rows, k))
    bounded_queries = home_results.withColumn("n_found", size("found")).drop("found")
    nearby_probes = cells.within_reach(
        bounded_queries.mapInArrow(build_nearby_probes, f"{PROBE_SCHEMA}, home bigint")
    )
    nearby_results = _ask(
        nearby_probes.where("group != home").drop("home"), cells.rows, k
    )
    candidates = home_results.unionByName(nearby_results).select(
        "row_id", inline("found")
    )
    return top_n_per_group(
        candidates, ["row_id"], ["squared_distance", "neighbor_row_id"], k
    )


def _partition_into_cells(train: DataFrame, k: int) -> tuple[DataFrame, BoundingBoxes]:
    """Return the training rows with their cell id as ``group``, and the cell directory."""
    spark = train.sparkSession
    rows_per_cell = max(
        CELL_ROWS.value(spark), train.count() / DIRECTORY_CELLS.value(spark)
    )
    sample_fraction = min(SAMPLE_ROWS_PER_CELL / rows_per_cell, 1.0)
    sample = train.select("features").sample(sample_fraction, seed=0).toArrow()
    partition = Partition.of(
        to_feature_matrix(sample["features"]), SAMPLE_ROWS_PER_CELL
    )

    @arrow_udf("bigint")
    def assign_cell(features: pa.Array) -> pa.Array:
        return pa.array(partition.leaf_of(to_feature_matrix(features)))

    # Among rows with identical features, only the first k can ever be selected as neighbors.
    # Sorting on the hash first avoids array comparisons.
    hashed = train.withColumn("hash", xxhash64("features"))
    cells = checkpointed(
        top_n_per_group(hashed, ["hash", "features"], ["row_id"], k).select(
            "row_id", "label", "features", assign_cell("features").alias("group")
        )
    )
    cell_stats = cells.groupBy("group").agg(count("*"), *bounding_box_aggs())
    leaves, counts, low, high = cell_stats.toArrow().columns
    extents = to_feature_matrix(low), to_feature_matrix(high)
    return cells, BoundingBoxes(
        partition, leaves.to_numpy(), counts.to_numpy(), *extents
    )


def _build_probe_batch(
    rows: pa.RecordBatch, cells: np.ndarray, reach: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "group": cells,
            "row_id": rows["row_id"],
            "features": rows["features"],
            "reach": reach,
        }
    )


def _ask(probes: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """Cogroup probes with their cells and search, replicating a cell per ``GROUP_ROWS`` probes."""
    probes = checkpointed(probes)
    n_parts = ceil(count("*") / GROUP_ROWS.value(probes.sparkSession)).alias(
        "left_parts"
    )
    split_counts = probes.groupBy("group").agg(n_parts, lit(1).alias("right_parts"))
    split_counts = split_counts.where(col("left_parts") > 1)
    tiles = cogroup_in_tiles(
        probes,
        cells,
        None if split_counts.isEmpty() else split_counts,
        "row_id",
        "row_id",
    )
    return tiles.applyInArrow(
        lambda cell_probes, cell: _search_cell(cell_probes, cell, k),
        PROBE_RESULT_SCHEMA,
    )


def _search_cell(probes: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    """Return each probe with its nearest neighbors in the cell as ``found``.

    If ``k`` neighbors are found, ``reach`` is tightened to the squared distance of the k-th.
    """
    cell = cell.sort_by("row_id")
    queries = to_feature_matrix(probes["features"])
    reach = probes["reach"].to_numpy().copy()
    batch_results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(cell) and len(probes):
        index = _CellIndex(to_feature_matrix(cell["features"]), k)
        for start in range(0, len(probes), PROBE_BATCH_SIZE):
            batch_slice = slice(start, start + PROBE_BATCH_SIZE)
            probe_idx, row_idx, distances = index.nearest(
                queries[batch_slice], reach[batch_slice]
            )
            batch_results.append((start + probe_idx, row_idx, distances))
    probe_idx, row_idx, distances = (
        np.concatenate(column) for column in zip(*batch_results)
    )
    offsets = np.searchsorted(probe_idx, np.arange(len(probes) + 1))
    has_k_neighbors = np.diff(offsets) == k
    reach[has_k_neighbors] = distances[offsets[1:][has_k_neighbors] - 1]
    neighbors = pa.StructArray.from_arrays(
        [
            cell["row_id"].to_numpy()[row_idx],
            cell["label"].to_numpy()[row_idx],
            distances,
        ],
        ["neighbor_row_id", "neighbor_label", "squared_distance"],
    )
    neighbor_lists = pa.ListArray.from_arrays(offsets, neighbors)
    probe_columns = {name: probes[name] for name in ("group", "row_id", "features")}
    return pa.table({**probe_columns, "reach": reach, "found": neighbor_lists})


class _CellIndex:
    """A spatial index over one cell, partitioned into leaves that are searched by brute force."""

    def __init__(self, points: np.ndarray, k: int):
        partition = Partition.of(points, max(LEAF_ROWS, 4 * k))
        leaf = partition.leaf_of(points)
        order = leaf.argsort()
        starts = find_run_starts(leaf[order])
        leaves = leaf[order][starts]
        counts = np.diff(starts, append=len(order))
        low, high = (
            ufunc.reduceat(points[order], starts) for ufunc in (np.minimum, np.maximum)
        )
        self.k, self.points = k, points
        self.boxes = BoundingBoxes(partition, leaves, counts, low, high)
        self.members = dict(zip(leaves, np.split(order, starts[1:])))

    def nearest(self, queries: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find each query's k nearest rows within ``reach``.

        Returns arrays of query indices, row indices and squared distances.
        """
        home_leaf, max_reach = self.boxes.home(queries, self.k)
        reach = np.minimum(reach, max_reach)
        candidates = list(
            self._scan(queries, reach, np.arange(len(queries)), home_leaf)
        )
        query_idx, leaf = self.boxes.within(queries, reach)
        candidates += self._scan(
            queries,
            reach,
            query_idx[leaf != home_leaf[query_idx]],
            leaf[leaf != home_leaf[query_idx]],
        )
        query_idx, row_idx, distances = (
            np.concatenate(column) for column in zip(*candidates)
        )
        order = np.lexsort((row_idx, distances, query_idx))
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self.k
        ]
        return query_idx[order], row_idx[order], distances[order]

    def _scan(
        self,
        queries: np.ndarray,
        reach: np.ndarray,
        query_idx: np.ndarray,
        leaf: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the rows within ``reach`` per (query, leaf) pair, tightening ``reach`` in place."""
        order = leaf.argsort()
        for pair_idx in np.split(order, find_run_starts(leaf[order]))[1:]:
            leaf_queries = query_idx[pair_idx]
            leaf_rows = self.members[leaf[pair_idx[0]]]
            differences = map(
                np.subtract.outer, queries[leaf_queries].T, self.points[leaf_rows].T
            )
            distances = squared_norm(differences)
            if len(leaf_rows) >= self.k:
                kth_distance = np.partition(distances, self.k - 1, axis=1)[
                    :, self.k - 1
                ]
                reach[leaf_queries] = np.minimum(reach[leaf_queries], kth_distance)
            query_pos, row_pos = np.nonzero(distances <= reach[leaf_queries, None])
            yield leaf_queries[query_pos], leaf_rows[row_pos], distances[
                query_pos, row_pos
            ]
