"""Exploratory analysis of step durations and problem difficulty.

Non-finite durations are ignored. Medians and quartiles are exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lit,
    sequence,
    when,
)

from firsttry.functions.fields import parsed_fields, problem_unit
from firsttry.functions.numeric import correlation, finite_or_null, is_correct
from firsttry.operators.frames import join_null_safe, build_report_grid, union_all
from firsttry.operators.histogram import (
    MEDIAN_DURATION_HISTOGRAM,
    STEP_DURATION_HISTOGRAM,
    Histogram,
)
from firsttry.operators.keys import attempt_count_aggs
from firsttry.operators.lookup import join_lookup_tables
from firsttry.operators.ordering import with_group_position, top_n_per_group
from firsttry.operators.quantiles import (
    SUMMARY_COLUMNS,
    exact_quantiles,
    compute_average_ranks,
    merge_counts,
    summarize,
    value_counts,
)
from firsttry.schema import CORRECT_DURATION, ERROR_DURATION
from firsttry.sources.tables import TableSources, load_table
from firsttry.workspace import checkpointed

__all__ = [
    "explore_training_log",
    "problem_median_durations",
    "slowest_steps_per_problem",
    "unit_duration_summary",
    "curriculum_rollup",
    "difficulty_measure_agreement",
]

MEDIAN_QUANTILE = {"median_sec": 0.5}
CURRICULUM_LEVELS = ("problem_unit", "problem_section", "problem_name")
TOP_N = 5


def compute_median_durations(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_durations`` and ``median_sec`` of the correct-step durations per group.

    Groups with a null key or no finite durations are omitted.
    """
    counts_df = value_counts(
        log_df.dropna(subset=keys), keys, finite_or_null(CORRECT_DURATION)
    )
    return exact_quantiles(counts_df, keys, MEDIAN_QUANTILE).withColumnRenamed(
        "n_values", "n_durations"
    )


def explore_training_log(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Report the training log's size, correct-step durations, and slowest and fastest problems.

    The report is in long format, with columns ``topic``, ``item`` and ``amount``. The topics are
    ``count`` (rows, students, problems), ``duration`` (summary statistics), ``density`` and ``cdf``
    (one-second bins up to 100), the ``slowest`` and ``fastest`` problems by median duration, and
    ``median_density`` (a histogram of those medians up to 25 seconds).
    """
    log_df = load_table(spark, tables, "train_log")
    totals_df = log_df.agg(
        count("*").alias("rows"),
        count_distinct("student_id").alias("students"),
        count_distinct("problem_name").alias("problems"),
    )
    counts_df = checkpointed(
        value_counts(log_df, ["problem_name"], finite_or_null(CORRECT_DURATION))
    )
    summary_df = summarize(merge_counts(counts_df, []), [])
    distribution_df = _compute_bin_distribution(
        STEP_DURATION_HISTOGRAM, counts_df, "value", "frequency"
    )
    medians_df = exact_quantiles(counts_df.dropna(), ["problem_name"], MEDIAN_QUANTILE)
    medians_df = checkpointed(medians_df.drop("n_values"))
    topic_dfs = {
        "count": totals_df.unpivot([], totals_df.columns, "item", "amount"),
        "duration": summary_df.unpivot([], summary_df.columns, "item", "amount"),
        "density": distribution_df.select("bin", "density"),
        "cdf": distribution_df.select("bin", "cdf"),
        "slowest": medians_df.orderBy(desc("median_sec"), "problem_name").limit(TOP_N),
        "fastest": medians_df.orderBy("median_sec", desc("problem_name")).limit(TOP_N),
        "median_density": _compute_bin_distribution(
            MEDIAN_DURATION_HISTOGRAM, medians_df, "median_sec"
        ).select("bin", "density"),
    }
    return union_all(
        topic_df.toDF("item", "amount").select(
            lit(topic).alias("topic"),
            col("item").cast("string"),
            col("amount").cast("double"),
        )
        for topic, topic_df in topic_dfs.items()
    )


def _compute_bin_distribution(
    histogram: Histogram, rows: DataFrame, *columns: str
) -> DataFrame:
    """Compute a column's distribution over all bins; proportions are null if no value is in range."""
    distribution_df = histogram.distribution(histogram.count(rows, [], *columns), [])
    return build_report_grid(rows.sparkSession, bin=range(histogram.n_bins)).join(
        distribution_df, "bin", "left"
    )


def problem_median_durations(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Rank all problems by median correct-step duration, slowest first."""
    log_df = load_table(spark, tables, "train_log")
    problems_df = (
        log_df.select("problem_name")
        .dropna()
        .distinct()
        .join(
            compute_median_durations(log_df, ["problem_name"]), "problem_name", "left"
        )
        .fillna(0, ["n_durations"])
    )
    ranked_df = with_group_position(
        problems_df, [], [desc_nulls_last("median_sec"), "problem_name"]
    )
    return ranked_df.select(*problems_df.columns, (col("position") + 1).alias("place"))


def slowest_steps_per_problem(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Return the five steps of each problem with the longest median correct-step duration."""
    steps_df = compute_median_durations(
        load_table(spark, tables, "train_log"), ["problem_name", "step_name"]
    )
    slowest_df = top_n_per_group(
        steps_df, ["problem_name"], [desc("median_sec"), "step_name"], TOP_N
    )
    return slowest_df.select(
        "problem_name", "place", "step_name", "n_durations", "median_sec"
    )


def unit_duration_summary(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Summarize step durations per unit, separately for correct and incorrect first attempts."""
    keys = ["problem_unit", "measure"]
    durations_df = (
        load_table(spark, tables, "train_log")
        .withColumn("problem_unit", problem_unit())
        .unpivot(
            "problem_unit", [CORRECT_DURATION, ERROR_DURATION], "measure", "seconds"
        )
    )
    rename_map = {name: f"{name}_sec" for name in SUMMARY_COLUMNS} | {
        "count": "n_values"
    }
    counts_df = value_counts(durations_df, keys, finite_or_null("seconds"))
    return summarize(counts_df, keys).withColumnsRenamed(rename_map)


def curriculum_rollup(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Roll up activity, correct rate and median duration by course, unit, section and problem.

    ``depth`` ranges from 0 for the course to 3 for a problem. The log is pre-aggregated at the
    finest grain, so only those aggregates are replicated to the higher levels.
    """
    log_df = load_table(spark, tables, "train_log").withColumns(parsed_fields())
    keys = ["depth", *CURRICULUM_LEVELS]
    activity_df = (
        _explode_curriculum_levels(
            log_df.groupBy(*CURRICULUM_LEVELS, "student_id").agg(*attempt_count_aggs())
        )
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("student_id").alias("n_students"),
            (F.sum("n_correct") / F.sum("n_rows")).alias("correct_rate"),
        )
    )
    counts_df = _explode_curriculum_levels(
        value_counts(log_df, CURRICULUM_LEVELS, finite_or_null(CORRECT_DURATION))
    )
    medians_df = exact_quantiles(
        merge_counts(counts_df, keys), keys, MEDIAN_QUANTILE
    ).drop("n_values")
    rollup_df = join_null_safe(activity_df, medians_df, keys, "left")
    if log_df.isEmpty():
        course_total_df = build_report_grid(
            spark, depth=[0], n_rows=[0], n_students=[0]
        )
        return rollup_df.unionByName(course_total_df, allowMissingColumns=True)
    return rollup_df


def _explode_curriculum_levels(rows: DataFrame) -> DataFrame:
    """Replicate each row once per curriculum level, setting the finer level columns to null."""
    level_columns = {
        name: when(col("depth") > level, col(name))
        for level, name in enumerate(CURRICULUM_LEVELS)
    }
    depths = sequence(lit(0), lit(len(CURRICULUM_LEVELS)))
    return rows.withColumn("depth", explode(depths)).withColumns(level_columns)


def difficulty_measure_agreement(
    spark: SparkSession, tables: TableSources
) -> DataFrame:
    """Correlate two measures of problem difficulty: median duration and correct rate."""
    log_df = load_table(spark, tables, "train_log")
    rates_df = log_df.groupBy("problem_name").agg(_correct_rate().alias("rate"))
    problems_df = checkpointed(
        compute_median_durations(log_df, ["problem_name"])
        .join(rates_df, "problem_name")
        .select("median_sec", "rate")
    )
    rank_lookups = {
        measure: checkpointed(compute_average_ranks(problems_df, measure))
        for measure in problems_df.columns
    }
    return join_lookup_tables(problems_df, rank_lookups).agg(
        count("*").alias("n_problems"),
        correlation("median_sec", "rate").alias("pearson"),
        correlation("median_sec_rank", "rate_rank").alias("spearman"),
    )


def _correct_rate() -> Column:
    return count_if(is_correct()) / count("*")
