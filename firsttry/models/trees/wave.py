"""Distributed training and scoring of a batch (*wave*) of trees.

Each tree is trained in two phases, following PLANET (Panda et al., 2009):

* The *trunk* consists of the root and all nodes too large for one task. It grows one level per
  pass: each partition builds histograms by node, feature and bin, and Spark sums them. Only the
  smaller child of a split is counted; its sibling's histogram is subtracted out of the parent's.
* The *branches* are the subtrees below the trunk. Sampled rows are shuffled once, keyed by the node
  at which they leave the trunk, and each of these bounded groups is trained in a single task.

Branches stay distributed as a split table. For scoring, each row is routed through the trunk and
co-grouped with the branch it reaches. Only the trunks are sent to every task, and the number of
trees per wave is limited to keep them small.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, lit, size

from firsttry.models.binning import N_BINS, N_FEATURES
from firsttry.models.blocks import Blocks
from firsttry.models.records import (
    fields_from_list_table,
    from_table,
    take_unchecked,
    make_records,
    runs_to_list_batch,
    table_schema,
    to_table,
)
from firsttry.models.training import NO_FOLD
from firsttry.models.trees.growth import (
    HISTOGRAM_CELLS_PER_NODE,
    TreeParams,
    grow_branches,
    unpack_counts,
    build_histogram,
    find_histogram_candidates,
    pack_sample_counts,
    padded,
)
from firsttry.models.trees.splits import (
    NODE_BITS,
    SPLIT_DTYPE,
    TREE_BITS,
    TREE_MASK,
    TreeRouter,
    compute_child_values,
    make_child_nodes,
    find_key_positions,
    concat_sorted_by_key,
    make_root_stubs,
    get_tree_ids,
)
from firsttry.operators.frames import union_all
from firsttry.operators.tiles import cogroup_in_tiles
from firsttry.settings import GROUP_ROWS
from firsttry.workspace import checkpointed

# Sparse histogram format: one row per non-empty cell of a node's histogram.
CELL_COUNT_DTYPE = np.dtype(
    [("slot", "i4"), ("cell", "i4"), ("zeros", "i8"), ("ones", "i8")]
)

# Maximum number of node histograms that a task holds in memory (100 MB).
NODES_PER_TASK = 1 << 11

# Number of nodes per batch during split selection.
NODES_PER_SPLIT_BATCH = 32

# Target rows per partition for each node of a tree, so that the histograms are smaller than the input.
ROWS_PER_NODE = 1 << 18

# If that yields many partitions, divide the rows evenly across cores instead, in partitions up to this size.
SHARE_ROWS = 1 << 21

# Row formats for the shuffle to branches. A training row's tree is an offset from its group's first tree.
TRAINING_ROW_DTYPE = np.dtype(
    [("tree", "u1"), ("draws", "u1"), ("bins", "u1", N_FEATURES)]
)
SCORING_ROW_DTYPE = np.dtype(
    [("row_id", "i8"), ("tree", "i4"), ("is_tracer", "?"), ("bins", "u1", N_FEATURES)]
)
MAX_TREES_PER_GROUP = 256

# Approximate number of (row, tree) pairs that a task emits per batch.
WORKING_ROWS = 1 << 16
GROUPS_PER_TASK = 2

# Branches without a leaf limit are slow to train. To reduce the impact of stragglers, each core gets
# up to TASKS_PER_CORE tasks of at least LEAST_TASK_ROWS rows.
TASKS_PER_CORE = 16
LEAST_TASK_ROWS = 1 << 19

# Leaf values are rounded to multiples of this so that their sum does not depend on tree order.
VALUE_QUANTIZATION_STEP = 2.0**-32


class ForestSpec(NamedTuple):
    """Specification of a forest that trains on all folds but ``held_out``, then scores that fold."""

    rules: TreeParams
    n_trees: int
    held_out: int = NO_FOLD


@dataclass(frozen=True)
class Wave:
    """A batch of trees from the forests in ``plantings``, trained together.

    ``trees`` holds their IDs, encoded as in the upper half of a split key. A node with at most
    ``branch_rows`` rows becomes a branch root. For small datasets, corresponding nodes of
    ``trees_per_group`` trees share a shuffle group to amortize the per-group overhead.
    Splits with a priority below ``floor`` may be skipped.
    """

    plantings: Sequence[ForestSpec]
    trees: np.ndarray
    bin_values: np.ndarray
    branch_rows: int
    trees_per_group: int
    floor: float = 0.0

    def grow_trunks(
        self, blocks: Blocks, mean_label: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow the trunks level by level and return their splits and the branch root nodes.

        A tree whose sample happens to be empty predicts ``mean_label``.
        """
        trunk = make_root_stubs(self.trees, 1.0, mean_label)
        parents = make_child_nodes(trunk)[1::2]
        totals_df = self._summed(blocks, self._counts(blocks, trunk, parents))
        splits = self._best_splits(parents, totals_df)
        sampled_indices = np.searchsorted(self.trees, get_tree_ids(splits))
        for stat in ("weight", "sum"):
            trunk[f"right_{stat}"][sampled_indices] = (
                splits[f"left_{stat}"] + splits[f"right_{stat}"]
            )
        branch_roots = []
        while True:
            splits = splits[splits["gain"] >= 0]
            trunk = concat_sorted_by_key(trunk, splits)
            nodes = self._worth_splitting(make_child_nodes(splits), trunk)
            is_large = nodes["weight"] > self.branch_rows
            branch_roots.append(nodes[~is_large])
            if not is_large.any():
                return trunk, concat_sorted_by_key(*branch_roots)
            nodes_to_count, terms = _plan_histogram_terms(
                nodes[is_large], splits, parents
            )
            parent_totals_df = totals_df.withColumn(
                "slot", col("slot") + len(nodes_to_count)
            )
            counts_df = self._counts(blocks, trunk, nodes_to_count).unionByName(
                parent_totals_df
            )
            counts_df = counts_df.join(
                broadcast(totals_df.sparkSession.createDataFrame(terms)), "slot"
            )
            signed_counts = (
                (col(name) * col("sign")).alias(name) for name in ("zeros", "ones")
            )
            counts_df = counts_df.select(
                col("node").alias("slot"), "cell", *signed_counts
            )
            parents = nodes[is_large]
            totals_df = self._summed(blocks, counts_df)
            splits = self._best_splits(parents, totals_df)

    def grow_branches(
        self, blocks: Blocks, trunk: np.ndarray, branch_roots: np.ndarray
    ) -> DataFrame:
        """Shuffle rows by branch root and lazily grow the branches, returning splits with ``group``."""
        branch_roots = branch_roots[branch_roots["priority"] >= self.floor]
        n_cores = blocks.frame.sparkSession.sparkContext.defaultParallelism
        n_rows = int(branch_roots["weight"].sum())
        n_tasks = max(n_cores, n_rows // (self.branch_rows * GROUPS_PER_TASK))
        if any(spec.rules.max_leaves is None for spec in self.plantings):
            n_tasks = max(
                n_tasks, min(n_cores * TASKS_PER_CORE, n_rows // LEAST_TASK_ROWS)
            )
        return (
            blocks.scatter(
                partial(self._rows_to_grow_on, trunk, branch_roots), TRAINING_ROW_DTYPE
            )
            .repartition(n_tasks, "group")
            .groupBy("group")
            .applyInArrow(
                lambda list_table: self._grow_group(branch_roots, list_table),
                table_schema(SPLIT_DTYPE).add("group", "long"),
            )
        )

    def leaf_values(
        self, blocks: Blocks, trunk: pa.Table, branches_df: DataFrame, n_prunings: int
    ) -> DataFrame:
        """Score each tree's held-out rows, returning ``tree``, ``row_id`` and ``value_<i>``.

        The input splits have ``kept_<i>`` columns marking those retained by pruning i. The result
        also includes each row's ``is_tracer`` flag and the key of its ``leaf`` before pruning.
        """
        trunk = trunk.sort_by("key")
        rows_df = blocks.scatter(
            partial(self._rows_to_score, from_table(trunk, SPLIT_DTYPE)),
            SCORING_ROW_DTYPE,
        )
        max_group_rows = GROUP_ROWS.value(branches_df.sparkSession)
        oversized_df = None
        if blocks.n_rows * min(self.trees_per_group, len(self.trees)) > max_group_rows:
            n_parts = ceil(F.sum(size("row_id")) / max_group_rows)
            part_counts_df = rows_df.groupBy("group").agg(n_parts.alias("left_parts"))
            oversized_df = part_counts_df.where(col("left_parts") > 1).withColumn(
                "right_parts", lit(1)
            )
        value_fields = (f"value_{i} double" for i in range(n_prunings))
        return cogroup_in_tiles(
            rows_df, branches_df, oversized_df, "row_id", "key"
        ).applyInArrow(
            lambda list_table, branch: _score_group(
                list_table, trunk, branch, n_prunings
            ),
            ", ".join(
                [
                    "tree bigint, row_id bigint, is_tracer boolean, leaf bigint",
                    *value_fields,
                ]
            ),
        )

    def _counts(
        self, blocks: Blocks, trunk: np.ndarray, nodes: np.ndarray
    ) -> DataFrame:
        """Build per-partition histograms for ``nodes`` in one pass, as ``CELL_COUNT_DTYPE`` rows."""
        n_cores = blocks.frame.sparkSession.sparkContext.defaultParallelism
        n_trees = len(np.unique(get_tree_ids(nodes)))
        target_partitions = n_cores * math.ceil(blocks.n_rows / (n_cores * SHARE_ROWS))
        min_rows = ROWS_PER_NODE * len(nodes) // n_trees
        blocks = blocks.in_partitions_of(
            max(min_rows, blocks.n_rows // target_partitions)
        )
        min_batches = len(nodes) // NODES_PER_TASK + 1
        n_tasks = n_cores * (2 if blocks.n_rows > ROWS_PER_NODE else 1)
        n_batches = max(min(n_trees, n_tasks // blocks.n_partitions), min_batches)
        return union_all(
            blocks.fold(
                partial(self._count_cells, trunk, nodes[slots], slots[0]),
                CELL_COUNT_DTYPE,
            )
            for slots in np.array_split(np.arange(len(nodes)), n_batches)
        )

    def _summed(self, blocks: Blocks, counts_df: DataFrame) -> DataFrame:
        """Sum counts by slot and cell, checkpointing the result if another level may reuse it."""
        totals_df = counts_df.groupBy("slot", "cell").agg(
            *(F.sum(x).alias(x) for x in ("zeros", "ones"))
        )
        return (
            checkpointed(totals_df) if blocks.n_rows > self.branch_rows else totals_df
        )

    def _best_splits(self, nodes: np.ndarray, totals_df: DataFrame) -> np.ndarray:
        """Return the best split of each node, sorted by key."""
        batches = totals_df.groupBy(
            F.floor(col("slot") / NODES_PER_SPLIT_BATCH).alias("batch")
        )
        splits_df = batches.applyInArrow(
            lambda x: self._choose_splits(nodes, x), table_schema(SPLIT_DTYPE)
        )
        return concat_sorted_by_key(from_table(splits_df.toArrow(), SPLIT_DTYPE))

    def _worth_splitting(self, nodes: np.ndarray, trunk: np.ndarray) -> np.ndarray:
        """Return the splittable nodes, except where higher-priority splits already reach ``max_leaves``."""
        should_split = np.zeros(len(nodes), bool)
        sorted_priorities = trunk["priority"][
            np.lexsort((-trunk["priority"], get_tree_ids(trunk)))
        ]
        start, end = (
            get_tree_ids(trunk).searchsorted(get_tree_ids(nodes), s)
            for s in ("left", "right")
        )
        for forest_id, (params, _, _) in enumerate(self.plantings):
            is_eligible = (
                get_tree_ids(nodes) >> TREE_BITS == forest_id
            ) & params.may_split(nodes)
            if params.max_leaves:
                cutoff = start + params.max_leaves - 1
                is_eligible &= (cutoff >= end) | (
                    nodes["priority"] > sorted_priorities.take(cutoff, mode="clip")
                )
            should_split |= is_eligible
        return nodes[should_split]

    # The methods below run on executors, on one block of rows or one shuffle group at a time.

    def _count_cells(
        self,
        trunk: np.ndarray,
        nodes: np.ndarray,
        first_slot: int,
        blocks: Iterator[np.ndarray],
    ) -> np.ndarray:
        counts = np.zeros((len(nodes), HISTOGRAM_CELLS_PER_NODE, 2), np.int64)
        for block in blocks:
            bins = padded(block["bins"])
            for slot, rows, packed_counts in self._rows_reaching(nodes, trunk, block):
                counts[slot] += unpack_counts(
                    build_histogram(bins, rows, packed_counts)
                )
        slot, cell = np.nonzero(counts[:, :, 0])
        n_samples, n_positive = counts[slot, cell].T
        slot += first_slot
        return make_records(
            CELL_COUNT_DTYPE,
            slot=slot,
            cell=cell,
            zeros=n_samples - n_positive,
            ones=n_positive,
        )

    def _choose_splits(self, nodes: np.ndarray, totals: pa.Table) -> pa.Table:
        cells = from_table(totals, CELL_COUNT_DTYPE)
        slots, node_index = np.unique(cells["slot"], return_inverse=True)
        feature, bin_index = np.divmod(cells["cell"], N_BINS)
        counts = np.zeros((N_FEATURES, len(slots), 2, N_BINS))
        counts[feature, node_index, :, bin_index] = np.column_stack(
            [cells["zeros"], cells["ones"]]
        )
        forest_ids = get_tree_ids(nodes[slots]) >> TREE_BITS
        splits = []
        for forest_id in np.unique(forest_ids):
            candidates = find_histogram_candidates(
                nodes[slots[forest_ids == forest_id]],
                counts[:, forest_ids == forest_id],
            )
            params = self._rules_of(candidates.nodes)
            splits.append(params.best_splits(candidates, self.bin_values))
            splits[-1]["gain"][~params.may_split(candidates.nodes)] = -1
        return to_table(np.concatenate(splits))

    def _rows_to_grow_on(
        self, trunk: np.ndarray, branch_roots: np.ndarray, block: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        group_keys = self._group_of(branch_roots["key"])
        bins = _copy_block_bins(block)
        tree_offsets = ((branch_roots["key"] - group_keys) >> NODE_BITS).astype(
            np.uint8
        )
        for slots, offsets, rows, packed_counts in _batch_runs(
            self._rows_reaching(branch_roots, trunk, block)
        ):
            row_tree_offsets = tree_offsets[slots].repeat(np.diff(offsets))
            fields = {
                "tree": row_tree_offsets,
                "draws": packed_counts,
                "bins": take_unchecked(bins, rows),
            }
            yield runs_to_list_batch(group_keys[slots], offsets, fields)

    def _grow_group(self, branch_roots: np.ndarray, list_table: pa.Table) -> pa.Table:
        group_key = list_table["group"][0].as_py()
        rows = fields_from_list_table(list_table, TRAINING_ROW_DTYPE)
        is_present = np.bincount(rows["tree"]) > 0
        nodes = branch_roots[
            find_key_positions(
                branch_roots["key"],
                group_key + (np.flatnonzero(is_present) << NODE_BITS),
            )
        ]
        slots = (is_present.cumsum() - 1).take(rows["tree"])
        params = self._rules_of(nodes)
        bins = rows["bins"]
        packed_counts = rows["draws"]
        splits = grow_branches(
            params, nodes, slots, bins, packed_counts, self.bin_values, self.floor
        )
        return to_table(splits).append_column(
            "group", [np.full(len(splits), group_key)]
        )

    def _rows_to_score(
        self, trunk: np.ndarray, block: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        router = TreeRouter(trunk)
        group_keys = self._group_of(router.edge_keys)
        tree_ids = router.edge_keys >> NODE_BITS
        row_ids, tracer_flags = (
            np.ascontiguousarray(block[name]) for name in ("row_id", "label")
        )
        bins = _copy_block_bins(block)
        routed_rows = self._ends(router, self.trees, block, held_out=True)
        for edges, offsets, rows in _batch_runs(
            (edge, rows) for _, edge, rows in routed_rows
        ):
            fields = {
                "row_id": row_ids.take(rows),
                "tree": tree_ids[edges].astype(np.int32).repeat(np.diff(offsets)),
                "is_tracer": tracer_flags.take(rows) != 0,
                "bins": bins.take(rows, axis=0),
            }
            yield runs_to_list_batch(group_keys[edges], offsets, fields)

    def _rows_reaching(
        self, nodes: np.ndarray, trunk: np.ndarray, block: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(node index, row indices, packed sample counts)`` for each node with sampled rows."""
        router = TreeRouter(trunk)
        slot_by_edge = find_key_positions(nodes["key"], router.edge_keys)
        row_ids, labels = (
            np.ascontiguousarray(block[name]) for name in ("row_id", "label")
        )
        tree_ids = get_tree_ids(nodes)
        routed_rows = self._ends(
            router, np.unique(tree_ids), block, held_out=False, wanted=slot_by_edge >= 0
        )
        for params, edge, rows in routed_rows:
            slot = slot_by_edge[edge]
            sample_counts = params.draws(take_unchecked(row_ids, rows), tree_ids[slot])
            if len(sampled := np.flatnonzero(sample_counts != 0)):
                rows = take_unchecked(rows, sampled)
                yield slot, rows, pack_sample_counts(
                    take_unchecked(sample_counts, sampled), take_unchecked(labels, rows)
                )

    def _ends(
        self,
        router: TreeRouter,
        trees: np.ndarray,
        block: np.ndarray,
        held_out: bool,
        wanted: np.ndarray | None = None,
    ) -> Iterator[tuple[TreeParams, int, np.ndarray]]:
        """Yield each tree's held-out or training rows, grouped by the edge where they exit the trunk."""
        bins = _copy_block_bins(block)
        for forest_id in np.unique(trees >> TREE_BITS):
            spec = self.plantings[forest_id]
            selected_rows = np.flatnonzero((block["fold"] == spec.held_out) == held_out)
            columns = np.ascontiguousarray(bins.take(selected_rows, axis=0).T)
            for tree_id in trees[trees >> TREE_BITS == forest_id].tolist():
                for edge, rows in router.rows_by_edge(columns, tree_id, wanted):
                    yield spec.rules, edge, (
                        rows
                        if len(selected_rows) == len(block)
                        else take_unchecked(selected_rows, rows)
                    )

    def _group_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each node's shuffle key: the key of the corresponding node in its group's first tree."""
        tree_offsets = ((keys >> NODE_BITS) & TREE_MASK) % self.trees_per_group
        return keys - (tree_offsets << NODE_BITS)

    def _rules_of(self, nodes: np.ndarray) -> TreeParams:
        return self.plantings[get_tree_ids(nodes)[0] >> TREE_BITS].rules


def _plan_histogram_terms(
    nodes: np.ndarray, splits: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, pa.Table]:
    """Plan histogram subtraction for ``nodes``, the children that ``splits`` created from ``parents``.

    Returns the nodes to count directly and a table of terms. Each term adds the counts of a ``slot``,
    multiplied by ``sign``, to those of a ``node``. Slots index the nodes to count, then the parents.
    """
    children = make_child_nodes(splits)
    edges = find_key_positions(children["key"], nodes["key"])
    parent_splits = splits[edges // 2]
    smaller_edges = edges // 2 * 2 + (
        parent_splits["right_weight"] < parent_splits["left_weight"]
    )
    edges_to_count, slots = np.unique(smaller_edges, return_inverse=True)
    larger_indices = np.flatnonzero(edges != smaller_edges)
    terms = {
        "slot": np.append(
            slots,
            len(edges_to_count)
            + find_key_positions(parents["key"], parent_splits["key"][larger_indices]),
        ),
        "sign": np.append(
            np.where(edges == smaller_edges, 1, -1), np.ones_like(larger_indices)
        ),
        "node": np.append(np.arange(len(nodes)), larger_indices),
    }
    return children[edges_to_count], pa.table(
        {name: x.astype(np.int32) for name, x in terms.items()}
    )


def _copy_block_bins(block: np.ndarray) -> np.ndarray:
    """Copy a block's bins into a contiguous matrix, row by row rather than byte by byte."""
    return block["bins"].view(f"V{N_FEATURES}").copy().view(np.uint8)


def _batch_runs(runs: Iterator[tuple]) -> Iterator[tuple[np.ndarray, ...]]:
    """Combine ``(key, *arrays)`` runs into batches of ``(keys, offsets, *concatenated arrays)``."""
    while True:
        batch, offsets = [], [0]
        while offsets[-1] < WORKING_ROWS and (run := next(runs, None)):
            batch.append(run)
            offsets.append(offsets[-1] + len(run[1]))
        if not batch:
            return
        keys, *arrays = zip(*batch)
        yield np.array(keys), np.array(offsets), *map(np.concatenate, arrays)


def _score_group(
    list_table: pa.Table, trunk: pa.Table, branch: pa.Table, n_prunings: int
) -> pa.Table:
    """Score a group's rows by routing them from their tree roots through the trunk and branch."""
    rows = fields_from_list_table(list_table, SCORING_ROW_DTYPE)
    tree_ids = rows["tree"].astype(np.int64)
    tree_range = np.array(
        [tree_ids.min(), tree_ids.max() + 1] if len(tree_ids) else [0, 0]
    )
    start, end = np.searchsorted(trunk["key"], tree_range << NODE_BITS)
    parts = [trunk[start:end], branch.select(trunk.column_names)]
    split_table = pa.concat_tables(parts, promote_options="default").sort_by("key")
    splits = from_table(split_table, SPLIT_DTYPE)
    router = TreeRouter(splits)
    edges = router.route(rows["bins"], tree_ids)
    values = (
        np.rint(compute_child_values(splits) / VALUE_QUANTIZATION_STEP)
        * VALUE_QUANTIZATION_STEP
    )
    columns = {
        "tree": tree_ids,
        "row_id": rows["row_id"],
        "is_tracer": rows["is_tracer"],
    }
    columns["leaf"] = router.edge_keys[edges]
    for i in range(n_prunings):
        edge_map = router.edges_after_pruning(split_table[f"kept_{i}"].to_numpy())
        columns[f"value_{i}"] = values[edge_map[edges]]
    return pa.table(columns)
