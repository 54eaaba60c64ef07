"""Helpers for creating and combining DataFrames."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets, with a leading ``split`` column identifying the source."""
    return union_all(
        df.select(lit(split).alias("split"), "*")
        for split, df in (("train", train_df), ("test", test_df))
    )


def build_report_grid(spark: SparkSession, **values: Iterable) -> DataFrame:
    """Build the Cartesian product of ``values``: the rows a report must have even without data."""
    grid_df = spark.range(1, numPartitions=1)
    for name, constants in values.items():
        grid_df = grid_df.withColumn(name, explode(lit(list(constants))))
    return grid_df.drop("id")


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, but with null-safe equality on the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*aliases.values())
