"""Model input: rows of ``row_id``, ``label`` and an array of the twelve ``features``."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from firsttry.functions.numeric import is_finite, is_labelled
from firsttry.schema import FEATURES, LABEL, NUMERIC_FEATURES
from firsttry.workspace import checkpointed

COPIES_PER_TASK = 1 << 20


def all_finite(columns: Iterable[str]) -> Column:
    """Return a condition that is true when all of the given columns are finite."""
    return reduce(operator.and_, (is_finite(name) for name in columns))


def normalized(features_df: DataFrame) -> DataFrame:
    """L2-normalize each row's numeric features. Zero vectors and categorical codes are unchanged."""
    numeric_columns = {name: col(name).cast("double") for name in NUMERIC_FEATURES}
    norm = sqrt(
        reduce(operator.add, (column * column for column in numeric_columns.values()))
    )
    return (
        features_df.withColumn("_length", when(norm == 0, 1.0).otherwise(norm))
        .withColumns(
            {name: column / col("_length") for name, column in numeric_columns.items()}
        )
        .drop("_length")
    )


def finite_features_or_null() -> Column:
    """Return the feature array column, which is null for rows with any non-finite feature."""
    return when(all_finite(FEATURES), _feature_array())


def to_model_input(features_df: DataFrame, normalize: bool = False) -> DataFrame:
    """Convert a feature table to model input, dropping rows with any non-finite feature."""
    finite_df = features_df.where(all_finite(FEATURES))
    return (normalized(finite_df) if normalize else finite_df).select(
        "row_id", col(LABEL).alias("label"), _feature_array().alias("features")
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.where(is_labelled("label"))


def with_unique_row_ids(df: DataFrame) -> DataFrame:
    """Assign each duplicate row a unique id so that bootstrapping samples it independently.

    The original id is kept as ``source_id``. Duplicates are counted and then regenerated, with
    heavily duplicated rows split across many tasks to avoid skew.
    """
    row_counts = df.groupBy(*df.columns).count()
    count = col("count")
    chunk_start = col("first")
    chunk_starts = explode(sequence(lit(1), count, lit(COPIES_PER_TASK)))
    skewed_chunks = row_counts.where(count > COPIES_PER_TASK).withColumn(
        "first", chunk_starts
    )
    chunks = row_counts.where(count <= COPIES_PER_TASK).withColumn("first", lit(1))
    chunks = chunks.union(skewed_chunks.repartition("row_id", "first"))
    copy_number = explode(
        sequence(chunk_start, least(chunk_start + COPIES_PER_TASK - 1, count))
    )
    id_columns = {"source_id": col("row_id"), "row_id": xxhash64("row_id", "copy")}
    exploded_df = chunks.withColumn("copy", copy_number).withColumns(id_columns)
    return checkpointed(exploded_df.select(*df.columns, "source_id"))


def _feature_array() -> Column:
    return array(*FEATURES).cast("array<double>")
