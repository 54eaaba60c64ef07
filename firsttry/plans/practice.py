"""Analysis of knowledge components and the effect of practice on performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    min_by,
    replace,
    size,
    sort_array,
    when,
)

from firsttry.functions.fields import (
    LIST_SEPARATOR,
    knowledge_components,
    split_list,
    parse_opportunity_count,
)
from firsttry.functions.numeric import is_labelled
from firsttry.models.curves import fit_curves
from firsttry.operators.keys import attempt_count_aggs
from firsttry.operators.ordering import running_totals, top_n_per_group
from firsttry.schema import LABEL, NAME_KEYS
from firsttry.sources.tables import TableSources, load_table

__all__ = [
    "component_learning_curves",
    "component_practice_slopes",
    "student_component_rates",
    "repeat_view_gains",
    "step_component_variants",
    "single_component_problems",
]

RECENT_ROWS = 5


def compute_practice_counts(log_df: DataFrame) -> DataFrame:
    """Count attempts (``n_pairs``) and successes (``n_correct``) per ``component`` and ``opportunity``.

    Each labelled row's component and opportunity lists are zipped by position. Rows whose lists
    differ in length are skipped, as are empty components and opportunities that are not positive
    numbers.
    """
    return (
        log_df.where(is_labelled())
        .select(
            LABEL,
            split_list("kc_default").alias("component"),
            split_list("opportunity_default").alias("entry"),
        )
        .where(size("component") == size("entry"))
        .select(LABEL, inline(arrays_zip("component", "entry")))
        .withColumn("opportunity", parse_opportunity_count(col("entry")))
        .where((col("component") != "") & (col("opportunity") > 0))
        .groupBy("component", "opportunity")
        .agg(count("*").alias("n_pairs"), F.sum(LABEL).alias("n_correct"))
    )


def component_learning_curves(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Compute each component's correct rate and cumulative correct rate at every opportunity."""
    n_pairs = col("n_pairs")
    n_correct = col("n_correct")
    counts_df = compute_practice_counts(load_table(spark, tables, "train_log"))
    weights = {"pairs": n_pairs, "correct": n_correct}
    running_rate = (col("correct_before") + n_correct) / (col("pairs_before") + n_pairs)
    return running_totals(counts_df, ["component"], ["opportunity"], weights).select(
        "component",
        "opportunity",
        "n_pairs",
        (n_correct / n_pairs).alias("correct_rate"),
        running_rate.alias("running_rate"),
    )


def component_practice_slopes(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Fit a learning curve per component to estimate its initial correct rate and practice effect.

    The log-odds of a correct first attempt are linear in the log of the opportunity count, with a
    unit L2 penalty on both coefficients. ``doubling_odds`` is the odds ratio for doubling the
    opportunity count.
    """
    counts_df = compute_practice_counts(
        load_table(spark, tables, "train_log")
    ).selectExpr(
        "component",
        "ln(opportunity) AS x",
        "n_pairs AS trials",
        "n_correct AS successes",
    )
    return fit_curves(counts_df, "component").selectExpr(
        "component",
        "trials AS n_pairs",
        "1 / (1 + exp(-a)) AS first_rate",
        "pow(2, b) AS doubling_odds",
    )


def student_component_rates(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Compute each student's correct rate per component, overall and for the latest five attempts."""
    keys = ["student_id", "component"]
    attempts_df = (
        load_table(spark, tables, "train_log")
        .where(col("student_id").isNotNull() & is_labelled())
        .select("row_id", "student_id", "kc_default", "first_transaction_time", LABEL)
        .distinct()
        .withColumn("component", explode(knowledge_components()))
    )
    overall_df = attempts_df.groupBy(*keys).agg(
        count("*").alias("n_rows"), avg(LABEL).alias("correct_rate")
    )
    latest_first = [desc_nulls_last("first_transaction_time"), desc("row_id")]
    recent_df = (
        top_n_per_group(attempts_df, keys, latest_first, RECENT_ROWS)
        .groupBy(*keys)
        .agg(avg(LABEL).alias("recent_rate"))
    )
    return overall_df.join(recent_df, keys)


def repeat_view_gains(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Measure, per problem, whether students improve on a step between consecutive problem views.

    Each row is emitted twice, as the earlier view of one pair and the later view of another, so a
    single aggregation both selects the first row of each view and pairs consecutive views.
    """
    is_later = col("is_later")
    earlier_view = col("problem_view").cast("bigint") - is_later.cast("int")
    before, after = col("before"), col("after")
    return (
        load_table(spark, tables, "train_log")
        .dropna(subset=[*NAME_KEYS, "problem_view"])
        .where(is_labelled())
        .withColumn("is_later", explode(lit([False, True])))
        .groupBy(*NAME_KEYS, earlier_view)
        .agg(
            min_by(LABEL, when(~is_later, col("row_id"))).alias("before"),
            min_by(LABEL, when(is_later, col("row_id"))).alias("after"),
        )
        .where(before.isNotNull() & after.isNotNull())
        .groupBy("problem_name")
        .agg(
            count("*").alias("n_pairs"),
            count_if(before < after).alias("n_improved"),
            count_if(before > after).alias("n_worsened"),
            avg(before).alias("rate_before"),
            avg(after).alias("rate_after"),
        )
    )


def step_component_variants(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Find the problem steps that are tagged with more than one distinct set of components."""
    step_keys = ["problem_name", "step_name"]
    variant_text = array_join(sort_array(knowledge_components()), LIST_SEPARATOR)
    variants_df = (
        load_table(spark, tables, "train_log")
        .dropna(subset=step_keys)
        .where(replace("kc_default", lit(LIST_SEPARATOR)) != "")
        .groupBy(*step_keys, variant_text.alias("variant_text"))
        .agg(
            count("*").alias("n_rows"), count_distinct("student_id").alias("n_students")
        )
    )
    weights = {"rows": col("n_rows"), "variants": lit(1)}
    return (
        running_totals(variants_df, step_keys, ["variant_text"], weights)
        .where(col("variants_total") > 1)
        .select(
            *variants_df.columns, (col("n_rows") / col("rows_total")).alias("row_share")
        )
    )


def single_component_problems(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Find the problems that practise exactly one component.

    A problem qualifies if its minimum and maximum components are equal, which avoids collecting sets.
    """
    return (
        load_table(spark, tables, "train_log")
        .where(col("problem_name").isNotNull())
        .groupBy("problem_name", "kc_default")
        .agg(*attempt_count_aggs())
        .groupBy("problem_name")
        .agg(
            F.min(array_min(knowledge_components())).alias("component"),
            F.max(array_max(knowledge_components())).alias("greatest"),
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_correct") / F.sum("n_rows")).alias("correct_rate"),
        )
        .where(col("component") == col("greatest"))
        .drop("greatest")
    )
