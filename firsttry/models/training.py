"""The training set and the preprocessing shared by several learners."""

import math
import threading
from collections.abc import Callable
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    xxhash64,
)

from firsttry.models.binning import N_FEATURES, FeatureBins, fit_bins
from firsttry.models.blocks import Blocks
from firsttry.models.records import to_feature_matrix, make_records
from firsttry.operators.lookup import join_lookup_tables
from firsttry.settings import GROUP_ROWS, TREE_BINS
from firsttry.workspace import checkpointed, ship_package

# Sentinel fold for scoring-only rows. Never assigned to a training row.
NO_FOLD = -1

BINNED_ROW_DTYPE = np.dtype(
    [
        ("row_id", "i8"),
        ("label", "i1"),
        ("fold", "i1"),
        ("bins", "u1", N_FEATURES),
        ("score", "f8"),
    ]
)
SCALED_ROW_DTYPE = np.dtype(
    [("row_id", "i8"), ("label", "f8"), ("features", "f8", N_FEATURES)]
)


class Scaling(NamedTuple):
    """Parameters that standardize each feature to approximately zero mean and unit variance."""

    shift: np.ndarray
    spread: np.ndarray

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Standardize a feature matrix."""
        return (features - self.shift) / self.spread


def _locked_cached_property(prepare: Callable) -> property:
    """Like ``functools.cached_property``, but locked so that only one thread computes the value."""

    @wraps(prepare)
    def getter(train: "TrainingSet"):
        with train._lock:
            if prepare not in train._prepared:
                train._prepared[prepare] = prepare(train)
            return train._prepared[prepare]

    return property(getter)


class TrainingSet:
    """Complete, labelled model input with a unique ``row_id`` and an optional ``fold`` column.

    Bins and blocks are computed lazily, cached, and shared by all learners.
    """

    def __init__(self, rows: DataFrame, parent: "TrainingSet | None" = None):
        self.rows, self._whole = rows, parent
        self.spark = rows.sparkSession
        self.n_rows, self.mean_label = rows.agg(count("*"), avg("label")).first()
        self._lock = threading.RLock()
        self._prepared = {}

    @_locked_cached_property
    def bins(self) -> FeatureBins:
        """The quantile bins of the features."""
        return (
            self._whole.bins
            if self._whole
            else fit_bins(self.rows, TREE_BINS.value(self.spark))
        )

    @_locked_cached_property
    def blocks(self) -> Blocks:
        """The rows packed as ``BINNED_ROW_DTYPE`` records."""
        rows = (
            self.rows
            if "fold" in self.rows.columns
            else self.rows.withColumn("fold", lit(0))
        )
        return _pack_binned_blocks(rows, self.n_rows, self.bins)

    @_locked_cached_property
    def blurred_rows(self) -> DataFrame | None:
        """Rows in groups with identical bins but differing features and labels; None if empty."""
        bins = self.bins

        @arrow_udf("binary")
        def encode_bins(features: pa.Array) -> pa.Array:
            binned = bins.apply(to_feature_matrix(features))
            buffers = [None, pa.py_buffer(np.ascontiguousarray(binned))]
            return pa.Array.from_buffers(
                pa.binary(N_FEATURES), len(binned), buffers
            ).cast("binary")

        ship_package(self.spark)
        rows = self.rows.withColumn("cell", xxhash64(encode_bins("features")))
        varies = [
            F.min(value) < F.max(value)
            for value in (col("label"), xxhash64("features"))
        ]
        cells = rows.groupBy("cell").agg((varies[0] & varies[1]).alias("is_blurred"))
        cells = checkpointed(cells.where("is_blurred"))
        if cells.isEmpty():
            return None
        ambiguous_rows = join_lookup_tables(rows, {"cell": cells}).where("is_blurred")
        return checkpointed(ambiguous_rows.select("row_id", "label", "features"))

    @_locked_cached_property
    def scaling(self) -> Scaling:
        """Feature means and standard deviations, rounded to be independent of summation order."""
        feature_cols = [col("features")[i] for i in range(N_FEATURES)]
        aggs = (
            array(*map(agg_fn, feature_cols)) for agg_fn in (avg, stddev_pop, F.min)
        )
        mean, stddev, minimum = np.array(self.rows.agg(*aggs).first())
        scale = np.where(stddev > 0, stddev, 1).astype(np.float32).astype(float)
        shift = minimum + np.rint((mean - minimum) / scale * 1024) * scale / 1024
        return Scaling(np.where(stddev > 0, shift, minimum), scale)

    @_locked_cached_property
    def scaled_blocks(self) -> Blocks:
        """The rows packed as ``SCALED_ROW_DTYPE`` records."""
        scaling = self.scaling

        def encode(batch: pa.RecordBatch) -> np.ndarray:
            passthrough = {name: batch[name].to_numpy() for name in ("row_id", "label")}
            features = scaling.apply(to_feature_matrix(batch["features"]))
            return make_records(SCALED_ROW_DTYPE, **passthrough, features=features)

        return Blocks.pack(self.rows, self.n_rows, SCALED_ROW_DTYPE, encode)

    def where(self, condition: Column) -> "TrainingSet":
        """Return a filtered subset. It reuses the parent's bins, which do not depend on labels."""
        return TrainingSet(self.rows.where(condition), self)

    def blocks_to_score(
        self, rows: DataFrame, tracers: DataFrame | None = None
    ) -> Blocks:
        """Pack ``rows`` for scoring, using the training bins and discarding their labels.

        ``tracers`` are extra rows included only to find their leaf assignments. They are flagged
        with a label of 1.
        """
        rows = rows.select("row_id", "features", lit(0).alias("label"))
        if tracers is not None:
            rows = rows.union(tracers.select("row_id", "features", lit(1)))
        return _pack_binned_blocks(
            rows.withColumn("fold", lit(NO_FOLD)), rows.count(), self.bins
        )


def _pack_binned_blocks(rows: DataFrame, n_rows: int, bins: FeatureBins) -> Blocks:
    def encode(batch: pa.RecordBatch) -> np.ndarray:
        passthrough = {
            name: batch[name].to_numpy() for name in ("row_id", "label", "fold")
        }
        return make_records(
            BINNED_ROW_DTYPE,
            **passthrough,
            bins=bins.apply(to_feature_matrix(batch["features"]))
        )

    return Blocks.pack(rows, n_rows, BINNED_ROW_DTYPE, encode)


def with_prediction(rows: DataFrame, prediction: Column | float | None) -> DataFrame:
    """Select the learner output schema: ``row_id``, ``label`` and ``prediction``."""
    return rows.select(
        "row_id", "label", lit(prediction).cast("double").alias("prediction")
    )


def repartition_for_scoring(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition ``rows`` evenly across all cores, for when scoring costs far more than I/O."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(
        1, math.ceil(n_rows / (cores * GROUP_ROWS.value(rows.sparkSession)))
    )
    return rows.repartition(cores * tasks_per_core, "row_id")


def prediction_column(
    spark: SparkSession, model: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a model of bounded size to ``features`` in Arrow batches, preserving nulls."""

    @arrow_udf("double")
    def predict_batch(features: pa.Array) -> pa.Array:
        is_missing = features.is_null().to_numpy(zero_copy_only=False)
        predictions = np.zeros(len(features))
        predictions[~is_missing] = model(to_feature_matrix(features))
        return pa.array(predictions, mask=is_missing)

    ship_package(spark)
    return predict_batch("features")


def score_rows(rows: DataFrame, model: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Score ``rows`` with ``model`` and return its output as ``prediction``."""
    return with_prediction(rows, prediction_column(rows.sparkSession, model))


def to_class_predictions(predictions: DataFrame) -> DataFrame:
    """Convert scores to classifier output: ``probability``, and a ``prediction`` of 1 above 0.5."""
    probability = col("prediction")
    predicted_class = (probability > 0.5).cast("int")
    return predictions.select(
        "row_id",
        "label",
        probability.alias("probability"),
        predicted_class.alias("prediction"),
    )
