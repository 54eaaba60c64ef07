"""Registry of the models to compare, and the tuned forest used for submissions."""

import json
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from firsttry.models.logistic import LogisticRegression
from firsttry.models.neighbors import BaggedNeighbors, NearestNeighbors
from firsttry.models.network import NeuralNetwork
from firsttry.models.training import TrainingSet, with_prediction
from firsttry.models.trees.boosting import (
    AdaptiveBoosting,
    GradientBoosting,
    RegularizedBoosting,
)
from firsttry.models.trees.forest import Forest
from firsttry.operators.frames import create_local_df


class Learner(Protocol):
    """A model type and its hyperparameters."""

    def predict(self, train: TrainingSet, df: DataFrame) -> DataFrame:
        """Fit on ``train`` and return ``row_id``, ``label`` and ``prediction`` for ``df``."""


@dataclass(frozen=True)
class ConstantMean:
    """A baseline that ignores the features and predicts the mean training label."""

    def predict(self, train: TrainingSet, df: DataFrame) -> DataFrame:
        """Predict the mean training label for every row of ``df``."""
        return with_prediction(df, train.mean_label)


# The eleven models with default hyperparameters. The slowest are listed first so they start first.
MODELS: dict[str, Learner] = {
    "gradient_boosting": GradientBoosting(),
    "regularized_boosting": RegularizedBoosting(),
    "adaptive_boosting": AdaptiveBoosting(),
    "network": NeuralNetwork(),
    "forest": Forest(),
    "bagged_trees": Forest(vote=True, seed=1),
    "tree": Forest(n_trees=1, sample_share=None, vote=True),
    "knn": NearestNeighbors(),
    "bagged_knn": BaggedNeighbors(),
    "logistic": LogisticRegression(),
    "mean": ConstantMean(),
}

# Hyperparameters of the forest used to predict test labels.
TUNED_FOREST = Forest(n_trees=260, max_depth=18, max_leaves=1100, min_split_rows=14)


def settings_table(spark: SparkSession, learner: Learner) -> DataFrame:
    """Return a single-row DataFrame with the learner's ``kind`` and JSON-encoded ``settings``."""
    row = (type(learner).__name__, json.dumps(asdict(learner)))
    return create_local_df(spark, [row], "kind string, settings string")


def load_settings(spark: SparkSession, path: str) -> Learner:
    """Load a learner from the :func:`settings_table` stored at ``path``."""
    learner_classes = {
        type(learner).__name__: type(learner) for learner in MODELS.values()
    }
    row = spark.read.parquet(path).first()
    settings = json.loads(row.settings).items()
    return learner_classes[row.kind](
        **{k: tuple(v) if isinstance(v, list) else v for k, v in settings}
    )
