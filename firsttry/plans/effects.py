"""Joint estimation of student ability and problem easiness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp

from firsttry.functions.numeric import is_labelled
from firsttry.models.crossed_effects import EFFECT_KEYS, fit_effects
from firsttry.operators.keys import KEY_COLUMNS, attempt_count_aggs
from firsttry.sources.tables import TableSources, load_table

__all__ = ["student_problem_effects"]


def student_problem_effects(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Estimate student ability and problem easiness, controlling for who attempted which problem.

    The log-odds of a correct attempt are a course-wide intercept plus a student effect and a problem
    effect, with a unit L2 penalty on every effect. An ``odds_factor`` above 1 indicates a stronger
    student or an easier problem.
    """
    pair_counts_df = (
        load_table(spark, tables, "train_log")
        .dropna(subset=EFFECT_KEYS)
        .where(is_labelled())
        .groupBy(*EFFECT_KEYS)
        .agg(*attempt_count_aggs())
    )
    return fit_effects(pair_counts_df).select(
        *KEY_COLUMNS, "n_rows", exp("effect").alias("odds_factor")
    )
