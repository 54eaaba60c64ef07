"""Refine the impure leaves of unpruned trees using the raw feature values.

Trees are trained on binned features, so rows that share all twelve bins land in the same leaf even
if their features and labels differ. This module splits such leaves further, by Gini impurity over
all thresholds. A leaf with too many distinct rows for one task is split with distributed Spark
operations, one level at a time.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode, struct, transform, when

from firsttry.models.records import to_feature_matrix, find_run_starts
from firsttry.models.trees.splits import MAX_DEPTH, NODE_MASK
from firsttry.operators.frames import union_all
from firsttry.operators.lookup import join_lookup_tables
from firsttry.operators.ordering import running_totals
from firsttry.settings import GROUP_ROWS
from firsttry.workspace import checkpointed

# Most leaves have few points, so leaves are batched into UDF calls of about this many points.
POINTS_PER_CALL = 2048

_RESULT_SCHEMA = "leaf bigint, features array<double>, value double"
_TOTAL_COLUMNS = ("weight", "ones")


def refine_leaf_values(points: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the refined leaf ``value`` for each distinct ``leaf`` and ``features`` to score.

    ``questions`` holds the rows to score. ``points`` holds the leaves' training rows, aggregated
    into a total ``weight`` and positive count (``ones``) per distinct feature vector.
    """
    points = points.withColumnRenamed("leaf", "node")
    questions = (
        questions.select("leaf", "features").distinct().withColumn("node", col("leaf"))
    )
    max_group_rows = GROUP_ROWS.value(points.sparkSession)
    results = []
    while True:
        points = checkpointed(points)
        refine_in_tasks = partial(
            _grow_subtrees_in_tasks, points.count() // POINTS_PER_CALL + 1
        )
        node_sizes = points.groupBy("node").count()
        large_nodes = checkpointed(node_sizes.where(col("count") > max_group_rows))
        if large_nodes.isEmpty():
            return union_all([*results, refine_in_tasks(points, questions)])
        split_lookup = {
            "node": checkpointed(
                _find_best_splits(
                    join_lookup_tables(points, {"node": large_nodes}).dropna()
                )
            )
        }
        points = join_lookup_tables(points, split_lookup)
        questions = checkpointed(join_lookup_tables(questions, split_lookup))
        is_small = col("feature").isNull()
        results.append(
            refine_in_tasks(points.where(is_small), questions.where(is_small))
        )
        questions = questions.where(~is_small).select("leaf", "features", _child())
        points = points.where(~is_small).select("features", "weight", "ones", _child())
        # Nodes at the maximum depth cannot split, so zero their features to merge them into one row.
        is_max_depth = col("node").bitwiseAND(NODE_MASK) >= 1 << MAX_DEPTH
        zero_features = transform("features", lambda _: lit(0.0))
        features = (
            when(is_max_depth, zero_features)
            .otherwise(col("features"))
            .alias("features")
        )
        points = points.groupBy("node", features).agg(*_total_aggs())


def _total_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]


def _child() -> Column:
    node = col("node")
    goes_right = get("features", "feature") > col("threshold")
    return (node + node.bitwiseAND(NODE_MASK) + goes_right.cast("int")).alias("node")


def _find_best_splits(points: DataFrame) -> DataFrame:
    """Return the ``feature`` and ``threshold`` of each node's best split."""
    value_counts = (
        points.select(
            "node", "weight", "ones", posexplode("features").alias("feature", "value")
        )
        .groupBy("node", "feature", "value")
        .agg(*_total_aggs())
    )
    totals = {name: col(name).cast("double") for name in ("weight", "ones")}
    value_counts = running_totals(value_counts, ["node", "feature"], ["value"], totals)
    score = _split_score(
        *(col(f"{name}_{suffix}") for suffix in ("before", "total") for name in totals)
    )
    candidate = struct((-score).alias("loss"), "feature", col("value").alias("above"))
    best_splits = (
        value_counts.where(col("weight_before") > 0)
        .groupBy("node")
        .agg(F.min(candidate).alias("cut"))
    )
    lower, upper = F.max("value"), col("above")
    midpoint = lower / 2 + upper / 2
    return (
        value_counts.join(best_splits.select("node", "cut.*"), ["node", "feature"])
        .where(col("value") < upper)
        .groupBy("node", "feature", "above")
        .agg(when(midpoint < upper, midpoint).otherwise(lower).alias("threshold"))
        .drop("above")
    )


def _split_score(left_weight, left_positives, weight, positives):
    """Return a score that increases with Gini gain. Accepts Spark columns or NumPy arrays."""
    right_positives = positives - left_positives
    return (
        left_positives * left_positives / left_weight
        + right_positives * right_positives / (weight - left_weight)
    )


def _grow_subtrees_in_tasks(
    n_calls: int, points: DataFrame, questions: DataFrame
) -> DataFrame:
    # Both sides share lineage, so re-alias their columns to avoid ambiguous references.
    bucket_expr = f"pmod(xxhash64(node), {n_calls}) AS call"
    points = points.selectExpr(
        bucket_expr, *(f"{x} AS {x}" for x in ("node", "features", *_TOTAL_COLUMNS))
    )
    questions = questions.selectExpr(
        bucket_expr, *(f"{x} AS {x}" for x in ("node", "leaf", "features"))
    )
    return (
        points.groupBy("call")
        .cogroup(questions.groupBy("call"))
        .applyInArrow(_grow_subtrees, _RESULT_SCHEMA)
    )


def _grow_subtrees(points: pa.Table, questions: pa.Table) -> pa.Table:
    """Score ``questions`` by growing each node's subtree only along the paths those rows take."""
    points, questions = points.sort_by("node"), questions.sort_by("node")
    train_features = to_feature_matrix(points["features"])
    query_features = to_feature_matrix(questions["features"])
    weight, positives = (
        points[name].to_numpy().astype(float) for name in ("weight", "ones")
    )
    values = np.zeros(len(query_features))

    def split_node(train_rows: np.ndarray, query_rows: np.ndarray, node: int) -> None:
        total = weight[train_rows].sum()
        total_positives = positives[train_rows].sum()
        values[query_rows] = total_positives / total
        if (
            not len(query_rows)
            or len(train_rows) == 1
            or total_positives in (0, total)
            or node >> MAX_DEPTH
        ):
            return
        order = train_rows[train_features[train_rows].argsort(axis=0)].T
        sorted_values = np.take_along_axis(train_features.T, order, axis=1)
        left_totals = (
            column[order].cumsum(axis=1)[:, :-1] for column in (weight, positives)
        )
        scores = np.where(
            sorted_values[:, :-1] < sorted_values[:, 1:],
            _split_score(*left_totals, total, total_positives),
            -1,
        )
        feature, position = np.unravel_index(scores.argmax(), scores.shape)
        lower, upper = sorted_values[feature, position : position + 2]
        threshold = midpoint if (midpoint := lower / 2 + upper / 2) < upper else lower
        for side in (0, 1):
            split_node(
                train_rows[(train_features[train_rows, feature] > threshold) == side],
                query_rows[(query_features[query_rows, feature] > threshold) == side],
                2 * node + side,
            )

    train_nodes = points["node"].to_numpy()
    query_nodes = questions["node"].to_numpy()
    for query_rows in np.split(
        np.arange(len(query_nodes)), find_run_starts(query_nodes)
    )[1:]:
        node = int(query_nodes[query_rows[0]])
        split_node(
            np.arange(*train_nodes.searchsorted([node, node + 1])),
            query_rows,
            node & NODE_MASK,
        )
    return questions.select(["leaf", "features"]).append_column("value", [values])
