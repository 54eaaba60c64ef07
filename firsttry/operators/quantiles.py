"""Exact quantiles, summary statistics and ranks, without collecting a group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, sqrt, try_divide, when

from firsttry.functions.numeric import squared_error, sum_or_zero
from firsttry.operators.ordering import running_totals

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
SUMMARY_COLUMNS = ("count", "mean", "std", "min", *QUARTILES, "max")


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the ``frequency`` of each non-null ``value``, grouped by ``keys``."""
    return (
        df.where(value.isNotNull())
        .groupBy(*keys, value.alias("value"))
        .agg(count("*").alias("frequency"))
    )


def merge_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up :func:`value_counts` output to coarser ``keys`` without rescanning the source rows."""
    return counts_df.groupBy(*keys, "value").agg(F.sum("frequency").alias("frequency"))


def exact_quantiles(
    counts_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and each named quantile per group from :func:`value_counts` output.

    Quantile p is linearly interpolated at zero-based position p * (n - 1) of the sorted values.
    """
    cumulative_df = running_totals(
        counts_df, keys, ["value"], {"values": col("frequency")}
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("frequency").alias("n_values"),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def _interpolate_quantile(probability: float) -> Column:
    def value_at(position: Column) -> Column:
        return F.max(when(col("values_before") <= position, col("value")))

    position = (col("values_total") - 1) * probability
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def summarize(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``SUMMARY_COLUMNS`` statistics per group from :func:`value_counts` output."""
    frequency = col("frequency")
    weights = {"values": frequency, "sum": frequency * col("value")}
    cumulative_df = running_totals(counts_df, keys, ["value"], weights)
    mean = col("sum_total") / col("values_total")
    sum_of_squares = F.sum(frequency * squared_error(col("value"), mean))
    sum_of_squares = when(count("*") > 1, sum_of_squares).otherwise(0.0)
    return cumulative_df.groupBy(*keys).agg(
        sum_or_zero(frequency).alias("count"),
        F.max(mean).alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("std"),
        F.min("value").alias("min"),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max("value").alias("max"),
    )


def compute_average_ranks(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of ``column`` with its one-based ``<column>_rank``, averaging ties."""
    counts_df = value_counts(df, [], col(column))
    cumulative_df = running_totals(
        counts_df, [], ["value"], {"values": col("frequency")}
    )
    rank = col("values_before") + (col("frequency") + 1) / 2
    return cumulative_df.select(
        col("value").alias(column), rank.alias(f"{column}_rank")
    )
