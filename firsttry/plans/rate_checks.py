"""Evaluate the four correct-rate features as predictors.

All rows with the same key share a rate, so errors are computed from per-key label counts without
joining the rates back to the log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from firsttry.functions.numeric import is_correct, is_labelled, sum_or_zero
from firsttry.operators.folds import N_FOLDS, with_folds
from firsttry.operators.frames import build_report_grid
from firsttry.operators.keys import (
    KEY_COLUMNS,
    count_keys_by_split,
    is_rate_eligible,
    unpivot_keys,
    observed_rate,
)
from firsttry.schema import LABEL, RATE_COLUMN_BY_KEY, SPLITS
from firsttry.sources.tables import TableSources, load_logs, load_table

__all__ = ["fallback_rate_coverage", "rate_baseline_errors", "cross_validate_rates"]


def fallback_rate_coverage(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Report each rate's fallback value and the number of test rows that use it, by reason.

    A test row uses the fallback if its key has no correct training rows or is unseen in training.
    """
    is_seen = col("n_rows") > 0
    has_rate = col("n_correct") > 0

    def count_test_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("n_test")))

    coverage = (
        count_keys_by_split(load_logs(spark, tables), RATE_COLUMN_BY_KEY)
        .groupBy("key_name")
        .agg(
            count_if(is_seen).alias("n_keys"),
            count_if(has_rate).alias("n_rated"),
            avg(observed_rate()).alias("fallback_rate"),
            count_test_rows(has_rate).alias("n_test_rated"),
            count_test_rows(is_seen & ~has_rate).alias("n_test_never_correct"),
            count_test_rows(~is_seen).alias("n_test_unseen"),
        )
    )
    return (
        build_report_grid(spark, key_name=RATE_COLUMN_BY_KEY)
        .join(coverage, "key_name", "left")
        .fillna(0, [name for name in coverage.columns if name.startswith("n_")])
    )


def rate_baseline_errors(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Compare training and test RMSE when each correct rate is used as the sole predictor.

    The gap measures target leakage, since a training row's rate includes its own label.
    """
    is_train = col("split") == "train"
    split_filters = {split: (is_train, col("split") == split) for split in SPLITS}
    errors = _compute_rate_errors(load_logs(spark, tables), "split", split_filters)
    return errors.select(
        "key_name", "split", col("n_scored").alias("n_labelled"), "rmse"
    )


def cross_validate_rates(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Estimate each correct rate's out-of-sample error with five-fold cross-validation."""
    labelled_rows = (
        load_table(spark, tables, "train_log")
        .where(is_labelled())
        .select("row_id", LABEL, *RATE_COLUMN_BY_KEY)
        .distinct()
    )
    fold_filters = {
        fold: (col("fold") != fold, col("fold") == fold) for fold in range(N_FOLDS)
    }
    return _compute_rate_errors(
        with_folds(labelled_rows), "fold", fold_filters
    ).withColumnRenamed("n_scored", "n_rows")


def _compute_rate_errors(
    rows: DataFrame, split_col: str, split_filters: dict[object, Sequence[Column]]
) -> DataFrame:
    """Compute ``n_scored``, ``n_fallback`` and ``rmse`` per key name and split.

    ``split_filters`` maps each split to a pair of conditions on ``split_col``: one selects the rows
    used to fit the rates, the other the rows used to evaluate them.
    """
    split_counts = array(
        *(
            struct(
                lit(split).alias(split_col),
                count_if(is_train).alias("n_rows"),
                count_if(is_train & is_correct() & is_rate_eligible()).alias(
                    "n_correct"
                ),
                count_if(is_eval & is_correct()).alias("ones"),
                count_if(is_eval & (col(LABEL) == 0)).alias("zeros"),
            )
            for split, (is_train, is_eval) in split_filters.items()
        )
    )
    ones = col("ones")
    zeros = col("zeros")
    uses_fallback = observed_rate().isNull()
    fallback_ones, fallback_zeros = (
        sum_or_zero(when(uses_fallback, n)) for n in (ones, zeros)
    )
    observed_sse = F.sum(_sum_squared_errors(observed_rate(), ones, zeros))
    fallback_sse = _sum_squared_errors(
        avg(observed_rate()), fallback_ones, fallback_zeros
    )
    errors = (
        unpivot_keys(rows, RATE_COLUMN_BY_KEY, split_col, LABEL)
        .groupBy(*KEY_COLUMNS)
        .agg(split_counts.alias("counts"))
        .select("key_name", inline("counts"))
        .groupBy("key_name", split_col)
        .agg(
            F.sum(ones + zeros).alias("n_scored"),
            (fallback_ones + fallback_zeros).alias("n_fallback"),
            sqrt(try_divide(observed_sse + fallback_sse, F.sum(ones + zeros))).alias(
                "rmse"
            ),
        )
    )
    return (
        build_report_grid(
            rows.sparkSession, key_name=RATE_COLUMN_BY_KEY, **{split_col: split_filters}
        )
        .join(errors, ["key_name", split_col], "left")
        .fillna(0, ["n_scored", "n_fallback"])
    )


def _sum_squared_errors(rate: Column, ones: Column, zeros: Column) -> Column:
    return ones * (1 - rate) * (1 - rate) + zeros * rate * rate
