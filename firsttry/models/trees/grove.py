"""Forests trained together and stored as distributed DataFrames of splits."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log2,
    shiftright,
    struct,
    when,
)

from firsttry.models.blocks import Blocks
from firsttry.models.records import to_table
from firsttry.models.training import TrainingSet
from firsttry.models.trees.splits import (
    NODE_BITS,
    NODE_MASK,
    SPLIT_DTYPE,
    TREE_BITS,
    TREE_MASK,
    get_tree_ids,
)
from firsttry.models.trees.wave import (
    MAX_TREES_PER_GROUP,
    WORKING_ROWS,
    ForestSpec,
    Wave,
)
from firsttry.operators.frames import union_all
from firsttry.operators.ordering import running_totals, top_n_per_group
from firsttry.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    SMALL_ARROW_BATCH_SETTINGS,
    session_defaults,
)
from firsttry.settings import BRANCH_ROWS, OPEN_NODES, WAVE_ROWS
from firsttry.workspace import checkpointed

# Leaf-capped trees are first grown down to this fraction of earlier trees' lowest cutoff priority.
FLOOR_SHARE = 0.9

# Number of trees used to estimate that cutoff, unless the data is small enough to group trees.
PILOT_TREES = 4

# Number of buckets per doubling of priority, used to count and prefilter splits before sorting.
PRIORITY_BUCKETS_PER_DOUBLING = 4


class Pruning(NamedTuple):
    """Hyperparameters that select a smaller forest from a trained one.

    Lowering the tree count, depth or leaf count, or raising the minimum split size, only removes
    splits, so a hyperparameter search can evaluate all such settings on one set of trees.
    """

    n_trees: int
    max_depth: int
    max_leaves: int | None
    min_split_rows: int
    vote: bool

    @property
    def caps_leaves(self) -> bool:
        """Whether ``max_leaves`` is stricter than the limit implied by ``max_depth``."""
        return self.max_leaves is not None and self.max_leaves < 2**self.max_depth

    @property
    def shape(self) -> "Pruning":
        """The per-tree settings of this pruning, with ``n_trees`` set to 1."""
        return self._replace(n_trees=1)

    def admits(self) -> Column:
        """Return a predicate for splits that satisfy ``max_depth`` and ``min_split_rows``."""
        node = col("key").bitwiseAND(NODE_MASK)
        has_min_rows = col("left_weight") + col("right_weight") >= self.min_split_rows
        return (node == 0) | ((node < 2**self.max_depth) & has_min_rows)


class GrownWave(NamedTuple):
    """A trained wave (batch of trees) with its trunk (upper) and branch (subtree) splits."""

    wave: Wave
    trunk: DataFrame
    branches: DataFrame

    def least_priorities(self, n_leaves: int) -> np.ndarray:
        """Return each tree's cutoff priority for ``n_leaves`` leaves, or 0 if it has too few."""
        splits = self.trunk.unionByName(self.branches.drop("group"))
        splits = splits.select(shiftright("key", NODE_BITS).alias("tree"), "priority")
        top_splits = top_n_per_group(splits, ["tree"], [desc("priority")], n_leaves)
        cutoff_by_tree = dict(
            top_splits.where(col("place") == n_leaves).drop("place").collect()
        )
        return np.array(
            [cutoff_by_tree.get(tree, 0.0) for tree in self.wave.trees.tolist()]
        )

    def only(self, trees: np.ndarray) -> "GrownWave":
        """Return this wave filtered to the given ``trees``."""
        is_selected = shiftright("key", NODE_BITS).isin(trees.tolist())
        splits = (df.where(is_selected) for df in (self.trunk, self.branches))
        return GrownWave(replace(self.wave, trees=trees), *splits)

    def pruned(self, prunings: Sequence[Pruning]) -> "GrownWave":
        """Filter to the splits retained by any pruning, adding a ``kept_<i>`` flag per pruning."""
        tree = shiftright("key", NODE_BITS)
        trunk, branches = (
            df.withColumn("tree", tree) for df in (self.trunk, self.branches)
        )
        keep_flags = {
            f"kept_{i}": pruning.admits() for i, pruning in enumerate(prunings)
        }
        capped = {
            f"kept_{i}": pruning
            for i, pruning in enumerate(prunings)
            if pruning.caps_leaves
        }
        if capped:
            splits = trunk.unionByName(branches.drop("group"))
            if any(spec.rules.max_leaves is None for spec in self.wave.plantings):
                splits = _filter_candidate_splits(splits, capped)
            tree_cutoffs = broadcast(_find_pruning_cutoffs(splits, capped))
            trunk, branches = (
                df.join(tree_cutoffs, "tree", "left") for df in (trunk, branches)
            )
            for name in capped:
                keep_flags[name] &= coalesce(
                    _best_first_sort_key() <= col(f"last_{name}"), lit(True)
                )
        is_used = reduce(operator.or_, map(col, keep_flags))
        return GrownWave(
            self.wave,
            trunk.withColumns(keep_flags)
            .where(is_used)
            .select(*self.trunk.columns, *keep_flags),
            branches.withColumns(keep_flags)
            .where(is_used)
            .select(*self.branches.columns, *keep_flags),
        )


def _best_first_sort_key() -> Column:
    """Return a sort key that orders a tree's splits best-first, with parents before children."""
    return struct((-col("priority")).alias("lateness"), "key")


def _filter_candidate_splits(
    splits: DataFrame, prunings: dict[str, Pruning]
) -> DataFrame:
    """Drop each tree's splits below the priority bucket where all prunings reach their leaf cap."""
    bucket = F.floor(
        PRIORITY_BUCKETS_PER_DOUBLING * log2(greatest("priority", lit(2.0**-64)))
    )
    splits = splits.withColumn("grade", bucket)
    counts = (
        count_if(pruning.admits()).alias(name) for name, pruning in prunings.items()
    )
    window = Window.partitionBy("tree").orderBy(desc("grade"))
    is_under_cap = (
        F.sum(x).over(window) - col(x) < p.max_leaves for x, p in prunings.items()
    )
    min_buckets = (
        splits.groupBy("tree", "grade")
        .agg(*counts)
        .select(
            "tree",
            when(reduce(operator.or_, is_under_cap), col("grade")).alias("grade"),
        )
        .groupBy("tree")
        .agg(F.min("grade").alias("lowest"))
    )
    return splits.join(broadcast(min_buckets), "tree").where(
        col("grade") >= col("lowest")
    )


def _find_pruning_cutoffs(splits: DataFrame, prunings: dict[str, Pruning]) -> DataFrame:
    """Return, per tree and named pruning, the sort key of the split that reaches the leaf cap."""
    eligible_splits = splits.select(
        "tree",
        "key",
        "priority",
        *(p.admits().alias(name) for name, p in prunings.items()),
    ).where(reduce(operator.or_, map(col, prunings)))
    counts = {name: col(name).cast("int") for name in prunings}
    is_last = {
        name: col(name) & (col(f"{name}_before") == pruning.max_leaves - 1)
        for name, pruning in prunings.items()
    }
    cutoff_aggs = [
        F.max(when(last, _best_first_sort_key())).alias(f"last_{name}")
        for name, last in is_last.items()
    ]
    return checkpointed(
        running_totals(eligible_splits, ["tree"], [desc("priority"), "key"], counts)
        .where(reduce(operator.or_, is_last.values()))
        .groupBy("tree")
        .agg(*cutoff_aggs)
    )


@dataclass(frozen=True)
class Grove:
    """The trained trees of one or more forest specs."""

    plantings: Sequence[ForestSpec]
    waves: Sequence[GrownWave]

    @staticmethod
    def grow(
        train: TrainingSet, forest_specs: Sequence[ForestSpec], store: bool
    ) -> "Grove":
        """Train all ``forest_specs``. Branches are recomputed on each use unless ``store`` is set.

        Training trunks shuffles only counts, so many waves share the same passes over the data.

        The trees of a forest reach a leaf cap at similar priorities, so later waves stop slightly
        below the lowest cutoff seen so far. Any tree left with too few leaves is regrown in full.
        """
        waves = []
        observed_cutoffs = []
        blocks = train.blocks
        wave_plan = _plan_waves(train, forest_specs)
        leaf_cap = (
            forest_specs[0].rules.max_leaves
            if store and len(forest_specs) == 1
            else None
        )
        if (
            leaf_cap
            and (first := wave_plan[0][0]).trees_per_group == 1
            and len(first.trees) > PILOT_TREES
        ):
            wave_plan[0][:1] = (
                replace(first, trees=x) for x in np.split(first.trees, [PILOT_TREES])
            )

        def grow_wave(
            wave: Wave, trunk_results: tuple[np.ndarray, np.ndarray]
        ) -> GrownWave:
            trunk, branch_roots = (
                x[np.isin(get_tree_ids(x), wave.trees)] for x in trunk_results
            )
            branches = wave.grow_branches(blocks, trunk, branch_roots)
            trunk = checkpointed(
                train.spark.createDataFrame(to_table(trunk)).coalesce(1)
            )
            return GrownWave(wave, trunk, checkpointed(branches) if store else branches)

        def grow_wave_to_cap(
            wave: Wave, floor: float, trunk_results: tuple
        ) -> list[GrownWave]:
            result = grow_wave(replace(wave, floor=floor), trunk_results)
            priorities = result.least_priorities(leaf_cap)
            is_complete = priorities >= floor
            observed_cutoffs.extend(priorities[is_complete].tolist())
            if is_complete.all():
                return [result]
            completed = (
                [result.only(wave.trees[is_complete])] if is_complete.any() else []
            )
            return completed + grow_wave_to_cap(
                replace(wave, trees=wave.trees[~is_complete]), 0.0, trunk_results
            )

        with session_defaults(
            train.spark, SHUFFLE_CLEANUP_SETTINGS | SMALL_ARROW_BATCH_SETTINGS
        ):
            for series in wave_plan:
                combined_wave = replace(
                    series[0], trees=np.concatenate([x.trees for x in series])
                )
                trunk_results = combined_wave.grow_trunks(blocks, train.mean_label)
                for wave in series:
                    if (
                        leaf_cap
                        and sum(map(len, wave_plan)) > 1
                        and all(observed_cutoffs)
                    ):
                        waves += grow_wave_to_cap(
                            wave,
                            FLOOR_SHARE * min(observed_cutoffs, default=0.0),
                            trunk_results,
                        )
                    else:
                        waves.append(grow_wave(wave, trunk_results))
        return Grove(forest_specs, waves)

    def predict(self, blocks: Blocks, prunings: Sequence[Pruning]) -> DataFrame:
        """Return ``planting``, ``row_id`` and a ``predictions`` array with one entry per pruning.

        Each forest scores the rows of ``blocks`` in its held-out fold. Prunings that differ only
        in ``n_trees`` share partial sums, which are bucketed by tree index.
        """
        tree_configs = list(dict.fromkeys(pruning.shape for pruning in prunings))
        tree, vote_aggs, mean_aggs = col("tree"), [], []
        for i, config in enumerate(tree_configs):
            value = col(f"value_{i}")
            vote = (value > 0.5).cast("double") if config.vote else value
            vote_aggs.append(F.sum(vote).alias(f"votes_{i}"))
        forest_sizes = sorted({pruning.n_trees for pruning in prunings})
        tree_bucket = coalesce(
            *(when(tree.bitwiseAND(TREE_MASK) < size, size) for size in forest_sizes)
        )
        forest_id = shiftright(tree, TREE_BITS).alias("planting")
        group_keys = [forest_id, col("row_id"), tree_bucket.alias("band")]
        partial_sums = self.sum_leaves(blocks, tree_configs, group_keys, vote_aggs)
        for pruning in prunings:
            votes = col(f"votes_{tree_configs.index(pruning.shape)}")
            mean_aggs.append(
                F.sum(when(col("band") <= pruning.n_trees, votes)) / pruning.n_trees
            )
        return partial_sums.groupBy("planting", "row_id").agg(
            array(*mean_aggs).alias("predictions")
        )

    def sum_leaves(
        self,
        blocks: Blocks,
        prunings: Sequence[Pruning],
        group_keys: list[Column],
        aggs: list[Column],
    ) -> DataFrame:
        """Aggregate each wave's :meth:`Wave.leaf_values` by ``group_keys``; checkpoint and union."""
        results = []
        for grown_wave in self.waves:
            wave, trunk, branches = grown_wave.pruned(prunings)
            trunk, branches = (
                splits.drop("gain", "priority") for splits in (trunk, branches)
            )
            values = wave.leaf_values(blocks, trunk.toArrow(), branches, len(prunings))
            with session_defaults(
                values.sparkSession,
                SHUFFLE_CLEANUP_SETTINGS | SMALL_ARROW_BATCH_SETTINGS,
            ):
                results.append(checkpointed(values.groupBy(*group_keys).agg(*aggs)))
        return union_all(results)

    def splits(self, pruning: Pruning) -> DataFrame:
        """Return the splits that remain after applying ``pruning``."""
        waves, trunks, branches = zip(*self.waves)
        _, *split_dfs = GrownWave(
            waves[0], union_all(trunks), union_all(branches)
        ).pruned([pruning])
        return union_all(df.select(*SPLIT_DTYPE.names) for df in split_dfs)


def _plan_waves(
    train: TrainingSet, forest_specs: Sequence[ForestSpec]
) -> list[list[Wave]]:
    """Batch the trees into series bounded by ``OPEN_NODES``, then waves bounded by ``WAVE_ROWS``.

    A trunk level has at most one node per ``branch_rows`` rows, and at most two per allowed leaf.
    Branch size scales with the square root of the row count: a trillion rows give branches of four
    million rows, and a quarter of a million branches in an unpruned tree.
    """
    spark, n_rows = train.spark, train.n_rows
    if max(spec.n_trees for spec in forest_specs) > TREE_MASK:
        raise ValueError(f"A forest can have {TREE_MASK} trees at most.")
    open_nodes = OPEN_NODES.value(spark)
    branch_rows = max(
        BRANCH_ROWS.value(spark), 4 * math.isqrt(n_rows), math.ceil(n_rows / open_nodes)
    )
    max_leaves = max(
        params.max_leaves or 2**params.max_depth for params, _, _ in forest_specs
    )
    nodes_per_tree = min(math.ceil(n_rows / branch_rows), 2 * max_leaves)
    rows_per_tree = min(n_rows, nodes_per_tree * branch_rows)
    wave_rows = WAVE_ROWS.value(spark) * spark.sparkContext.defaultParallelism
    series_size = max(1, open_nodes // nodes_per_tree)
    wave_size = max(1, wave_rows // rows_per_tree)
    trees = np.concatenate(
        [
            (forest_id << TREE_BITS) + np.arange(spec.n_trees)
            for forest_id, spec in enumerate(forest_specs)
        ]
    )
    trees_per_group = min(
        max(1, min(branch_rows, WORKING_ROWS) // n_rows), MAX_TREES_PER_GROUP
    )
    wave = Wave(forest_specs, trees, train.bins.typical, branch_rows, trees_per_group)
    return [
        [
            replace(wave, trees=wave_trees)
            for wave_trees in _split_evenly(series, wave_size)
        ]
        for series in _split_evenly(trees, series_size)
    ]


def _split_evenly(trees: np.ndarray, most: int) -> list[np.ndarray]:
    return np.array_split(trees, math.ceil(len(trees) / most))
