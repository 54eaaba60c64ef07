"""Numeric column expressions for labels, scores and timestamps."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    covar_pop,
    date_from_unix_date,
    floor,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    unix_seconds,
    when,
)

from firsttry.schema import LABEL

SECONDS_PER_DAY = 86_400


def is_finite(column: str | Column) -> Column:
    """Return false for NaN and infinities, null for null. (Spark orders NaN above infinity.)"""
    value = col(column) if isinstance(column, str) else column
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(column), col(column))


def is_labelled(label_col: str = LABEL) -> Column:
    """Check whether a row's label is 0 or 1."""
    return col(label_col).isin(0, 1)


def is_correct() -> Column:
    """Check whether a row's first attempt was correct."""
    return col(LABEL) == 1


def to_binary_label(probability: Column) -> Column:
    """Threshold a probability: 1 if at least 0.5, 0 if below, null for null."""
    return (probability >= 0.5).cast("int")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, exact for any bigint."""
    return call_function("div", dividend, divisor)


def sum_or_zero(value: str | Column) -> Column:
    """Aggregate: like ``sum``, but returns 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def squared_error(prediction: Column, label: Column) -> Column:
    """Return the squared difference between a prediction and its label."""
    return (prediction - label) * (prediction - label)


def rmse(prediction: Column, label: Column) -> Column:
    """Aggregate: root mean squared error."""
    return sqrt(avg(squared_error(prediction, label)))


def correlation(x_col: str, y_col: str) -> Column:
    """Aggregate: Pearson correlation; null if either column is constant."""
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    return when(both_vary, try_divide(covar_pop(x_col, y_col), stddev_product))


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
