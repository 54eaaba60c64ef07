"""Monitoring tables that are updated incrementally as log rows and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    max_by,
    struct,
    try_divide,
    unix_micros,
)

from firsttry.functions.fields import problem_unit
from firsttry.functions.numeric import SECONDS_PER_DAY, is_correct, utc_date
from firsttry.operators.histogram import STEP_DURATION_HISTOGRAM
from firsttry.operators.keys import attempt_count_aggs, observed_rate
from firsttry.schema import CORRECT_DURATION, LOG_COLUMNS
from firsttry.sources.tables import TableSources, stream_table
from firsttry.streaming.sinks import upsert_stream
from firsttry.workspace import resolve_output_folder

__all__ = [
    "stream_student_rates",
    "stream_duration_histogram",
    "stream_daily_problem_rates",
    "stream_latest_updates",
]

LATENESS_THRESHOLD_MICROS = SECONDS_PER_DAY * 1_000_000


def stream_student_rates(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Maintain each student's attempt counts, correct rate and latest attempt time.

    Rates are computed from the stored counts at read time, because the fallback rate for students
    with no correct attempts depends on all other students.
    """
    counts_df = (
        stream_table(spark, tables, "train_log")
        .groupBy("student_id")
        .agg(
            *attempt_count_aggs(), F.max("first_transaction_time").alias("last_attempt")
        )
    )
    stored_df = upsert_stream(
        counts_df, ["student_id"], resolve_output_folder(spark, output, "student-rates")
    )
    rate = coalesce(observed_rate(), stored_df.agg(avg(observed_rate())).scalar())
    return stored_df.select(
        "student_id", "n_rows", "n_correct", rate.alias("rate"), "last_attempt"
    )


def stream_duration_histogram(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Maintain a per-unit histogram of correct step durations, from 0 to 100 seconds."""
    log_df = stream_table(spark, tables, "train_log").withColumn(
        "problem_unit", problem_unit()
    )
    counts_df = STEP_DURATION_HISTOGRAM.count(
        log_df, ["problem_unit"], CORRECT_DURATION
    )
    stored_df = upsert_stream(
        counts_df,
        ["problem_unit", "bin"],
        resolve_output_folder(spark, output, "seconds"),
    )
    return STEP_DURATION_HISTOGRAM.distribution(
        stored_df, ["problem_unit"]
    ).withColumnRenamed("bin", "bin_start")


def stream_daily_problem_rates(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Maintain each problem's correct rate per UTC attempt date, counting late deliveries separately.

    A delivery is late if it was received more than 24 hours after the attempt. Deliveries are
    deduplicated by ``delivery_id``.
    """
    keys = ["problem_name", "attempt_day"]
    delay_micros = unix_micros("received_at") - unix_micros("first_transaction_time")
    is_late = delay_micros > LATENESS_THRESHOLD_MICROS
    rates_df = (
        stream_table(spark, tables, "log_updates")
        .dropna(subset=["problem_name", "first_transaction_time"])
        .select(
            "delivery_id",
            "problem_name",
            utc_date("first_transaction_time").alias("attempt_day"),
            is_late.alias("is_late"),
            (~is_late & is_correct()).alias("is_timely_success"),
        )
        .dropDuplicates(["delivery_id"])
        .groupBy(*keys)
        .agg(
            (n_on_time := count_if(~col("is_late"))).alias("n_on_time"),
            count_if("is_late").alias("n_late"),
            try_divide(count_if("is_timely_success"), n_on_time).alias("correct_rate"),
        )
    )
    return upsert_stream(
        rates_df, keys, resolve_output_folder(spark, output, "daily-rates")
    )


def stream_latest_updates(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Maintain the latest delivered version and the version count of each log row."""
    version = struct(*LOG_COLUMNS[1:], "delivery_id", "received_at")
    latest_df = (
        stream_table(spark, tables, "log_updates")
        .dropDuplicates(["delivery_id"])
        .groupBy("row_id")
        .agg(
            max_by(version, "delivery_id").alias("newest"),
            count("*").alias("n_versions"),
        )
        .select("row_id", "newest.*", "n_versions")
    )
    return upsert_stream(
        latest_df, ["row_id"], resolve_output_folder(spark, output, "latest-updates")
    )
