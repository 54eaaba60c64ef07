"""Single-pass, fixed-memory approximations for logs too large to aggregate exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from firsttry.functions.fields import problem_unit
from firsttry.functions.numeric import is_finite, sum_or_zero
from firsttry.schema import CORRECT_DURATION
from firsttry.sources.tables import TableSources, load_logs, load_table
from firsttry.workspace import checkpointed

__all__ = ["approx_distinct_keys", "approx_problem_quantiles", "approx_frequent_steps"]

DISTINCT_COUNT_COLUMNS = {
    "n_students": "student_id",
    "n_problems": "problem_name",
    "n_steps": "step_name",
}

# A theta sketch of 2^14 hashes is exact up to that many values, then has a standard error of 0.8%.
THETA_SIZE_BITS = 14

PERCENTILES = [25, 50, 75, 90, 99]
# Bounds the relative rank error of each quantile at 1/1000.
QUANTILE_ACCURACY = 1000

FREQUENT_ITEM_THRESHOLD = 0.0045
# With this many counters, the error in each count is below 0.05% of the total row count.
FREQUENT_ITEM_COUNTERS = 6000


def approx_distinct_keys(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Estimate distinct student, problem and step counts across both logs, per unit and in total.

    The total is the union of the per-unit sketches. A theta sketch depends only on the set of
    values, so duplicates and row order do not affect the estimates.
    """
    # Hash the keys first because the sketch ignores empty strings.
    key_hashes = {
        count_col: when(col(key).isNotNull(), xxhash64(key))
        for count_col, key in DISTINCT_COUNT_COLUMNS.items()
    }
    unit_sketches = checkpointed(
        load_logs(spark, tables)
        .groupBy(problem_unit().alias("problem_unit"))
        .agg(
            lit(False).alias("is_total"),
            count("*").alias("n_rows"),
            *(
                theta_sketch_agg(key_hashes[count_col], THETA_SIZE_BITS).alias(
                    count_col
                )
                for count_col in key_hashes
            ),
        )
    )
    total_sketches = unit_sketches.agg(
        lit(True).alias("is_total"),
        sum_or_zero("n_rows").alias("n_rows"),
        *(
            theta_union_agg(count_col, THETA_SIZE_BITS).alias(count_col)
            for count_col in key_hashes
        ),
    )
    return unit_sketches.unionByName(total_sketches, allowMissingColumns=True).select(
        "is_total",
        "problem_unit",
        "n_rows",
        *(
            theta_sketch_estimate(count_col).alias(count_col)
            for count_col in key_hashes
        ),
    )


def approx_problem_quantiles(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Estimate the quartiles, p90 and p99 of the correct step duration for each problem."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    return (
        load_table(spark, tables, "train_log")
        .where(col("problem_name").isNotNull() & is_finite(CORRECT_DURATION))
        .groupBy("problem_name")
        .agg(
            count("*").alias("n_durations"),
            lit(PERCENTILES).alias("pct"),
            percentile_approx(CORRECT_DURATION, probabilities, QUANTILE_ACCURACY).alias(
                "duration_sec"
            ),
        )
        .select(
            "problem_name", "n_durations", inline(arrays_zip("pct", "duration_sec"))
        )
        .select("problem_name", "pct", "n_durations", "duration_sec")
    )


def approx_frequent_steps(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Find the step names that account for roughly 0.5% or more of the training log.

    Among rows with a step name, every name with a frequency of at least 0.5% is reported, and none
    below 0.4%. Each task emits one frequent-items sketch, so the long tail is never shuffled.
    """
    max_candidates = int(1 / FREQUENT_ITEM_THRESHOLD) + 50
    top_k = call_function(
        "approx_top_k",
        col("step_name"),
        lit(max_candidates),
        lit(FREQUENT_ITEM_COUNTERS),
    )
    return (
        load_table(spark, tables, "train_log")
        .where(col("step_name").isNotNull())
        .agg(top_k.alias("top"), count("*").alias("n_total"))
        .select(inline("top").alias("step_name", "n_rows"), "n_total")
        .where(col("n_rows") >= FREQUENT_ITEM_THRESHOLD * col("n_total"))
    )
