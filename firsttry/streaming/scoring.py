"""Streaming feature extraction, scoring and evaluation for test rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from firsttry.functions.fields import parsed_fields, problem_unit
from firsttry.functions.numeric import squared_error
from firsttry.models.catalog import TUNED_FOREST
from firsttry.models.matrix import finite_features_or_null
from firsttry.models.training import (
    TrainingSet,
    repartition_for_scoring,
    with_prediction,
)
from firsttry.models.trees.forest import PortableForest
from firsttry.operators.keys import (
    count_keys,
    build_key_lookup,
    observed_rate,
    fill_missing_rates,
)
from firsttry.operators.lookup import join_lookup_tables
from firsttry.plans.predictions import training_rows
from firsttry.plans.runs import join_scores_with_labels
from firsttry.schema import LABEL, RATE_COLUMN_BY_KEY, RATE_COLUMNS
from firsttry.sources.folders import exists
from firsttry.sources.tables import TableSources, load_table, stream_table
from firsttry.streaming.sinks import append_stream
from firsttry.workspace import checkpointed, resolve_output_folder

__all__ = ["stream_test_features", "stream_score_saved_model", "stream_unit_errors"]


def stream_test_features(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Parse incoming test rows and join the four correct rates computed from the training log."""
    counts_df = checkpointed(count_keys(load_table(spark, tables, "train_log")))
    rate_lookups = {
        key: build_key_lookup(counts_df, key, observed_rate().alias(rate_col))
        for key, rate_col in RATE_COLUMN_BY_KEY.items()
    }
    derived_cols = parsed_fields() | fill_missing_rates(counts_df)

    def add_features(batch_df: DataFrame) -> DataFrame:
        return (
            join_lookup_tables(batch_df, rate_lookups)
            .withColumns(derived_cols)
            .select("row_id", *parsed_fields(), *RATE_COLUMNS)
        )

    output_folder = resolve_output_folder(spark, output, "test-features")
    return append_stream(
        stream_table(spark, tables, "test_log"), output_folder, add_features
    )


def stream_score_saved_model(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Score incoming ``feature_test`` rows with the tuned forest in ``<output>/model``.

    The first run fits and saves the forest. Every run scores with the saved model.
    """
    output_folder = resolve_output_folder(spark, output, "scoring")
    if not exists(spark, model_path := f"{output_folder}/model"):
        TUNED_FOREST.fit(TrainingSet(training_rows(spark, tables))).save(
            spark, model_path
        )
    prediction = PortableForest.load(spark, model_path).prediction(spark)
    input_cols = {"label": col(LABEL), "features": finite_features_or_null()}
    features_df = stream_table(spark, tables, "feature_test").withColumns(input_cols)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return with_prediction(
            repartition_for_scoring(batch_df, batch_df.count()), prediction
        )

    return append_stream(
        features_df.select("row_id", *input_cols), output_folder, score_batch
    )


def stream_unit_errors(
    spark: SparkSession, tables: TableSources, output: str | None = None
) -> DataFrame:
    """Join the score and label streams, in any arrival order, and maintain RMSE per run and unit.

    Each micro-batch stores partial sums for its new pairs, which are aggregated at read time.
    """
    keys = ["run_name", "problem_unit"]
    pairs_df = join_scores_with_labels(
        stream_table(spark, tables, "model_scores"),
        stream_table(spark, tables, "test_log"),
        problem_unit().alias("problem_unit"),
    )

    def sum_squared_errors(batch_df: DataFrame) -> DataFrame:
        squared_error_sum = F.sum(squared_error(col("score"), col("label")))
        return batch_df.groupBy(*keys).agg(
            count("*").alias("n_pairs"), squared_error_sum.alias("errors")
        )

    return (
        append_stream(
            pairs_df,
            resolve_output_folder(spark, output, "unit-errors"),
            sum_squared_errors,
        )
        .groupBy(*keys)
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            sqrt(F.sum("errors") / F.sum("n_pairs")).alias("rmse"),
        )
    )
