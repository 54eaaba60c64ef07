"""Prediction jobs, one per model type: fit on ``feature_train`` and score ``feature_test``.

Models are trained on the rows that have twelve finite features and a label of 0 or 1, and score
every test row that has twelve finite features. Test labels are only passed through.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, shiftright, sqrt, when

from firsttry.functions.numeric import is_labelled, squared_error
from firsttry.models.catalog import MODELS, TUNED_FOREST
from firsttry.models.matrix import filter_labelled, to_model_input
from firsttry.models.neighbor_search import find_nearest_neighbors
from firsttry.models.training import TrainingSet
from firsttry.models.trees.splits import NODE_BITS
from firsttry.operators.frames import build_report_grid
from firsttry.schema import FEATURES
from firsttry.sources.tables import TableSources, load_table

__all__ = [
    "predict_constant_mean",
    "predict_decision_tree",
    "predict_random_forest",
    "predict_bagged_trees",
    "predict_gradient_boosting",
    "predict_regularized_boosting",
    "predict_adaptive_boosting",
    "predict_logistic_regression",
    "predict_neural_network",
    "predict_nearest_neighbors",
    "predict_bagged_neighbors",
    "approx_nearest_neighbors",
    "forest_feature_importance",
]

# Fraction of the exact search radius within which the approximate search probes other cells.
APPROXIMATE_SEARCH_EFFORT = 0.4


def training_rows(
    spark: SparkSession, tables: TableSources, normalize: bool = False
) -> DataFrame:
    """Load the rows of ``feature_train`` that are valid for training."""
    return filter_labelled(
        to_model_input(load_table(spark, tables, "feature_train"), normalize)
    )


def rows_to_predict(
    spark: SparkSession, tables: TableSources, normalize: bool = False
) -> DataFrame:
    """Load the rows of ``feature_test`` that are valid for scoring."""
    return to_model_input(load_table(spark, tables, "feature_test"), normalize)


def _predict(
    spark: SparkSession, tables: TableSources, model: str, normalize: bool = False
) -> DataFrame:
    training_set = TrainingSet(training_rows(spark, tables, normalize))
    return MODELS[model].predict(
        training_set, rows_to_predict(spark, tables, normalize)
    )


def predict_constant_mean(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Predict the mean training label for every test row, as a baseline for the other models."""
    error = squared_error(col("prediction"), col("label"))
    predictions_df = _predict(spark, tables, "mean")
    return predictions_df.withColumn("squared_error", when(is_labelled("label"), error))


def predict_decision_tree(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Predict a binary class with a single unpruned classification tree."""
    predictions_df = _predict(spark, tables, "tree")
    return predictions_df.withColumn("prediction", col("prediction").cast("int"))


def predict_random_forest(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Predict a probability with 100 unpruned regression trees on row-normalized features."""
    return _predict(spark, tables, "forest", normalize=True)


def predict_bagged_trees(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Predict a probability from the votes of 100 bagged trees on row-normalized features."""
    return _predict(spark, tables, "bagged_trees", normalize=True)


def predict_gradient_boosting(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Predict a probability and a binary class with 200 gradient-boosted trees of depth 3."""
    return _predict(spark, tables, "gradient_boosting")


def predict_regularized_boosting(
    spark: SparkSession, tables: TableSources
) -> DataFrame:
    """Predict a probability and a binary class with 100 leaf-regularized boosted trees of depth 6."""
    return _predict(spark, tables, "regularized_boosting")


def predict_adaptive_boosting(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Predict a probability with up to 50 shallow trees, boosted by reweighting high-error rows."""
    return _predict(spark, tables, "adaptive_boosting")


def predict_logistic_regression(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Predict a probability and a binary class with L2-regularized logistic regression."""
    return _predict(spark, tables, "logistic")


def predict_neural_network(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Predict a probability with a multilayer perceptron with tanh layers of 100, 5 and 100 units."""
    return _predict(spark, tables, "network")


def predict_nearest_neighbors(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Predict the mean label of the five nearest training rows, using exact search."""
    return _predict(spark, tables, "knn")


def predict_bagged_neighbors(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Average the 5-nearest-neighbor prediction over 100 bootstrap samples of the training rows."""
    return _predict(spark, tables, "bagged_knn")


def approx_nearest_neighbors(
    spark: SparkSession, tables: TableSources, k: int = 5
) -> DataFrame:
    """Find the approximate ``k`` nearest training rows of each test row, on normalized features.

    Cells that barely overlap a row's search radius are pruned, so most rows probe a single cell.
    Reported distances are exact, and each is at most 2.5 times the distance to the true neighbor
    of the same rank.
    """
    train_df = training_rows(spark, tables, True)
    test_df = rows_to_predict(spark, tables, True)
    return find_nearest_neighbors(
        train_df, test_df, k, APPROXIMATE_SEARCH_EFFORT
    ).select(
        "row_id",
        "place",
        "neighbor_row_id",
        "neighbor_label",
        sqrt("squared_distance").alias("distance"),
    )


def forest_feature_importance(spark: SparkSession, tables: TableSources) -> DataFrame:
    """Compute each feature's importance as its share of the tuned forest's squared-error reduction.

    Importances are normalized within each tree and then averaged across trees.
    """
    training_set = TrainingSet(training_rows(spark, tables))
    importances_df = (
        TUNED_FOREST.splits(training_set)
        .where(col("gain") > 0)
        .groupBy(shiftright("key", NODE_BITS).alias("tree"), "feature")
        .agg(F.sum("gain").alias("gain"))
        .withColumn(
            "share", col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
        )
        .groupBy(get(lit(list(FEATURES)), "feature").alias("feature"))
        .agg(F.sum("share").alias("share"))
        .withColumn(
            "importance", col("share") / F.sum("share").over(Window.partitionBy())
        )
        .drop("share")
    )
    return (
        build_report_grid(spark, feature=FEATURES)
        .join(importances_df, "feature", "left")
        .fillna(0)
        .withColumn("n_train", lit(training_set.n_rows).cast("bigint"))
    )
