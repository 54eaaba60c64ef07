"""Table reader, column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

from firsttry.operators.lookup import join_lookup_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by the CRC-32 of the decimal ``doc_id``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_ids(df: DataFrame, count: int, key: str = "doc_id") -> DataFrame:
    """Sample up to ``count`` ids by hash, independently of partitioning and row order."""
    ids = df.select(key).where(col(key).isNotNull())
    return ids.orderBy(xxhash64(key), key).limit(count).distinct()


def sample_rows(df: DataFrame, count: int, key: str = "doc_id") -> DataFrame:
    """Return all rows for up to ``count`` sampled ids."""
    return df.join(broadcast(sample_ids(df, count, key)), key, "semi")


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Other values are ignored; conflicts resolve to 1."""
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col(column).cast("int").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(col(column).cast("int")).alias("label")
    )


def join_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Pack each row of ``docs`` into the struct ``row`` and join ``decisions`` on ``doc_id``.

    ``decisions`` has one row per ``doc_id`` and is read twice. Texts are shuffled only if it is too
    large to broadcast. The struct prevents column name collisions between the two DataFrames.
    """
    return join_lookup_tables(
        docs.select(struct("*").alias("row"), "doc_id"), {"doc_id": decisions}
    )
