"""Intermediate tables, written to shared storage so that they survive executor loss."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from firsttry.session import SHUFFLE_CLEANUP_SETTINGS, session_defaults
from firsttry.sources.folders import delete_folder
from firsttry.workspace import resolve_output_folder


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table, in shared storage by default, and read it back."""
    spark = df.sparkSession
    path = resolve_output_folder(spark, path, "table")
    with session_defaults(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Coalesce narrow rows to two partitions per core to avoid a small file per shuffle task."""
    return df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)


class ScratchSpace:
    """Context manager for temporary tables, which are deleted on exit or earlier by ``drop``."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = resolve_output_folder(spark, None, "scratch")
        self._tables: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        delete_folder(self._spark, self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and truncate its lineage."""
        self._tables.append(materialize(df, f"{self._folder}/{len(self._tables)}"))
        return self._tables[-1]

    def summary(self, df: DataFrame) -> DataFrame:
        """Materialize a narrow shuffle result in a small number of files.

        Spark only applies skew join optimization when both sides come directly from a shuffle, so
        materialize an aggregate before joining it back to skewed data.
        """
        return self.store(compact_partitions(df))

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``."""
        for table in tables:
            delete_folder(self._spark, f"{self._folder}/{self._tables.index(table)}")
