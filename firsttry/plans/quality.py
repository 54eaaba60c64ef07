"""Data quality jobs for the logs: row preview, column profiling and validation."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    get,
    lit,
    nanvl,
    row_number,
    size,
    stack,
    struct,
    when,
)

from firsttry.functions.fields import entry_count, opportunity_avg
from firsttry.functions.numeric import is_finite, is_labelled
from firsttry.operators.frames import build_report_grid, union_all
from firsttry.operators.lookup import join_lookup_tables
from firsttry.schema import DURATIONS, LABEL, LOG_COLUMNS, LOG_FIELDS, NAME_KEYS, SPLITS
from firsttry.sources.folders import publish_table
from firsttry.sources.tables import TableSources, load_logs, load_table
from firsttry.workspace import checkpointed, resolve_output_folder

__all__ = ["preview_first_rows", "log_column_profile", "validate_logs"]


def preview_first_rows(
    spark: SparkSession, tables: TableSources, count: int = 100
) -> DataFrame:
    """Return the first rows of the training log by ``row_id``, numbered from 1 in ``place``."""
    preview_df = load_table(spark, tables, "train_log").orderBy("row_id").limit(count)
    return preview_df.select(
        row_number().over(Window.orderBy("row_id")).alias("place"), "*"
    )


def log_column_profile(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Count rows, missing (null or NaN) and distinct values for each column of both logs.

    ``in_both_logs`` flags the columns that are also populated in the test log, and are therefore
    usable by a model.
    """
    logs_df = load_logs(spark, tables)
    sql_types = dict.fromkeys(field.type for field in LOG_FIELDS)
    profile_df = union_all(
        _profile_columns(logs_df, sql_type) for sql_type in sql_types
    )
    in_both_logs = F.min("n_distinct").over(Window.partitionBy("column_name")) > 0
    return (
        build_report_grid(spark, split=SPLITS, column_name=LOG_COLUMNS)
        .join(profile_df, ["split", "column_name"], "left")
        .fillna(0)
        .withColumn("in_both_logs", in_both_logs)
    )


def _profile_columns(logs_df: DataFrame, sql_type: str) -> DataFrame:
    """Profile all columns of one SQL type together so that they share a shuffle."""
    column_names = [field.name for field in LOG_FIELDS if field.type == sql_type]
    stack_args = (
        arg for index, name in enumerate(column_names) for arg in (lit(index), name)
    )
    unpivot_expr = stack(lit(len(column_names)), *stack_args).alias("number", "value")
    value = nanvl("value", lit(None)) if sql_type == "double" else col("value")
    return (
        logs_df.select("split", unpivot_expr)
        .groupBy("split", "number", "value")
        .count()
        .groupBy("split", "number")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(value.isNull(), col("count"))).alias("n_missing"),
            F.count(value).alias("n_distinct"),
        )
        .withColumn("column_name", get(lit(column_names), "number"))
        .drop("number")
    )


def validate_logs(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Count the rows that would break or distort the feature build, per log and quality check.

    Invalid rows are deduplicated and written to ``<output>/faulty_rows``, along with their failed
    checks (``faults``) and occurrence count (``n_copies``).
    """
    checks = _quality_checks()
    failed_checks = array_compact(
        array(*(when(check, name) for name, check in checks.items()))
    )
    # Rows with the same ID are exact duplicates, so only the IDs are shuffled to detect them.
    logs_df = load_logs(spark, tables).withColumn("key", struct("split", "row_id"))
    duplicate_keys_df = (
        logs_df.groupBy("key").agg(F.count("*").alias("n_copies")).where("n_copies > 1")
    )
    joined_df = join_lookup_tables(
        logs_df, {"key": checkpointed(duplicate_keys_df)}
    ).drop("key")
    unique_df = joined_df.where("n_copies IS NULL").fillna(1, ["n_copies"])
    deduplicated_df = unique_df.union(
        joined_df.where("n_copies IS NOT NULL").distinct()
    )
    invalid_df = deduplicated_df.withColumn("faults", failed_checks).where(
        size("faults") > 0
    )
    published_df = publish_table(
        invalid_df, f"{resolve_output_folder(spark, output, 'validation')}/faulty_rows"
    )
    first_occurrence_adjustment = (col("fault") == "repeat").cast("int")
    failure_counts_df = (
        published_df.withColumn("fault", explode("faults"))
        .groupBy("split", "fault")
        .agg(
            F.sum(col("n_copies") - first_occurrence_adjustment).alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    return (
        build_report_grid(spark, split=SPLITS, fault=checks)
        .join(failure_counts_df, ["split", "fault"], "left")
        .fillna(0, ["n_rows"])
    )


def _quality_checks() -> dict[str, Column]:
    hierarchy = col("problem_hierarchy")
    missing_key_conditions = (col(key).isNull() | (col(key) == "") for key in NAME_KEYS)
    invalid_duration_conditions = (
        (col(name) < 0) | ~is_finite(name) for name in DURATIONS
    )
    return {
        "missing_key": reduce(operator.or_, missing_key_conditions),
        "bad_hierarchy": hierarchy.isNull() | ~hierarchy.contains(","),
        "bad_opportunity": opportunity_avg().isNull(),
        "list_mismatch": entry_count("kc_default")
        != entry_count("opportunity_default"),
        "no_label": col(LABEL).isNull() | ~is_labelled(),
        "bad_duration": reduce(operator.or_, invalid_duration_conditions),
        "repeat": col("n_copies") > 1,
    }
