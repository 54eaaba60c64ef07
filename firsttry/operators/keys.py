"""Ordinal codes and correct rates for a log's key columns (student, problem, step and so on).

All keys are unpivoted into one long-format table of ``key_name`` and ``key_value``, so they share
a single scan and a single pre-aggregated shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from firsttry.functions.numeric import is_correct
from firsttry.operators.ordering import with_group_position
from firsttry.schema import LABEL, RATE_COLUMN_BY_KEY

KEY_COLUMNS = ("key_name", "key_value")


def unpivot_keys(
    log_df: DataFrame, key_names: Iterable[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per log row and key name, retaining ``id_cols``."""
    return log_df.unpivot(list(id_cols), list(key_names), *KEY_COLUMNS)


def is_rate_eligible() -> Column:
    """Match every key value, including null, except a null ``kc_default`` (no knowledge components)."""
    return (col("key_name") != "kc_default") | col("key_value").isNotNull()


def build_key_lookup(keys_df: DataFrame, key_name: str, *columns: Column) -> DataFrame:
    """Build the lookup table for one key, with ``key_value`` renamed to that key's name."""
    return keys_df.where(col("key_name") == key_name).select(
        col("key_value").alias(key_name), *columns
    )


def attempt_count_aggs() -> list[Column]:
    """Return the aggregate expressions ``n_rows`` (including unlabelled rows) and ``n_correct``."""
    return [count("*").alias("n_rows"), count_if(is_correct()).alias("n_correct")]


def count_keys(log_df: DataFrame) -> DataFrame:
    """Compute :func:`attempt_count_aggs` for every key that has a correct-rate feature."""
    return (
        unpivot_keys(log_df, RATE_COLUMN_BY_KEY, LABEL)
        .where(is_rate_eligible())
        .groupBy(*KEY_COLUMNS)
        .agg(*attempt_count_aggs())
    )


def count_keys_by_split(logs_df: DataFrame, key_names: Iterable[str]) -> DataFrame:
    """Compute the training ``n_rows`` and ``n_correct``, and ``n_test``, per key of the unioned logs."""
    is_eligible_train_row = (col("split") == "train") & is_rate_eligible()
    return (
        unpivot_keys(logs_df, key_names, "split", LABEL)
        .groupBy(*KEY_COLUMNS)
        .agg(
            count_if(is_eligible_train_row).alias("n_rows"),
            count_if(is_eligible_train_row & is_correct()).alias("n_correct"),
            count_if(col("split") == "test").alias("n_test"),
        )
    )


def with_codes(keys_df: DataFrame) -> DataFrame:
    """Add a zero-based ordinal ``code`` for each key's distinct values, in sorted order."""
    ranked_df = with_group_position(keys_df, ["key_name"], ["key_value"])
    return ranked_df.withColumnRenamed("position", "code").drop("group_size")


def observed_rate() -> Column:
    """Return ``n_correct / n_rows``, or null for a key with no correct attempts."""
    return when(col("n_correct") > 0, try_divide("n_correct", "n_rows"))


def compute_fallback_rates(counts_df: DataFrame) -> DataFrame:
    """Compute ``fallback_rate``, the unweighted mean of the observed rates, per ``key_name``."""
    return counts_df.groupBy("key_name").agg(
        avg(observed_rate()).alias("fallback_rate")
    )


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add each key's ``rate``, and an ``is_fallback`` flag for keys with no observed rate."""
    fallback_rates_df = broadcast(compute_fallback_rates(counts_df))
    return counts_df.join(fallback_rates_df, "key_name").select(
        *counts_df.columns,
        coalesce(observed_rate(), "fallback_rate").alias("rate"),
        observed_rate().isNull().alias("is_fallback"),
    )


def fill_missing_rates(counts_df: DataFrame) -> dict[str, Column]:
    """Return ``withColumns`` expressions that fill nulls in each rate feature with its fallback rate."""
    fallback_rates = dict(compute_fallback_rates(counts_df).collect())
    return {
        rate_col: coalesce(rate_col, lit(fallback_rates.get(key_name)))
        for key_name, rate_col in RATE_COLUMN_BY_KEY.items()
    }
