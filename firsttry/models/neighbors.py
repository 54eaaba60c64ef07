"""K-nearest-neighbor models, with and without bagging."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    sort_array,
    sqrt,
    struct,
)

from firsttry.models.draws import balanced_counts
from firsttry.models.neighbor_search import find_nearest_neighbors
from firsttry.models.training import TrainingSet, with_prediction
from firsttry.workspace import checkpointed


@dataclass(frozen=True)
class NearestNeighbors:
    """Predicts the mean label of the ``k`` nearest training rows by Euclidean distance."""

    k: int = 5

    def predict(self, train: TrainingSet, rows: DataFrame) -> DataFrame:
        """Score ``rows``. The result also includes the neighbors' ``farthest_distance``."""
        predictions = (
            find_nearest_neighbors(train.rows, rows, self.k)
            .groupBy("row_id")
            .agg(
                avg("neighbor_label").alias("prediction"),
                sqrt(F.max("squared_distance")).alias("farthest_distance"),
            )
        )
        return rows.select("row_id", "label").join(predictions, "row_id", "left")


@dataclass(frozen=True)
class BaggedNeighbors:
    """Averages ``k``-nearest-neighbor predictions over bootstrap samples (bags).

    A bootstrap sample only reweights the training rows, so all bags share one search: each bag
    scans a row's neighbors in distance order until it has ``k`` draws. The search fetches
    ``k + spare_rows`` neighbors; the rare rows that need more are retried with a larger limit.
    """

    k: int = 5
    n_bags: int = 100
    spare_rows: int = 27
    seed: int = 0

    def predict(self, train: TrainingSet, rows: DataFrame) -> DataFrame:
        """Score ``rows``."""
        if not train.n_rows:
            return with_prediction(rows, None)
        predictions = self._answers(train, rows, self.k + self.spare_rows)
        return rows.select("row_id", "label").join(predictions, "row_id")

    def _answers(
        self, train: TrainingSet, rows: DataFrame, n_neighbors: int
    ) -> DataFrame:
        n_neighbors = min(n_neighbors, train.n_rows)
        has_all_rows = n_neighbors == train.n_rows

        @arrow_udf("double")
        def average_over_bags(neighbors: pa.Array) -> pa.Array:
            columns = neighbors.flatten().flatten()
            _, ids, labels = (
                column.to_numpy().reshape(-1, n_neighbors) for column in columns
            )
            n_draws, n_positives = self._draw(ids, labels)
            n_nonempty_bags = np.maximum(np.count_nonzero(n_draws, axis=1), 1)
            prediction = (n_positives / np.maximum(n_draws, 1)).sum(
                axis=1
            ) / n_nonempty_bags
            return pa.array(
                prediction, mask=None if has_all_rows else n_draws.min(axis=1) < self.k
            )

        neighbor = struct("place", "neighbor_row_id", "neighbor_label")
        predictions = checkpointed(
            find_nearest_neighbors(train.rows, rows, n_neighbors)
            .groupBy("row_id")
            .agg(sort_array(collect_list(neighbor)).alias("neighbors"))
            .select("row_id", average_over_bags("neighbors").alias("prediction"))
        )
        unscored = predictions.where(col("prediction").isNull())
        if unscored.isEmpty():
            return predictions
        retried = self._answers(
            train, rows.join(unscored, "row_id", "left_semi"), 4 * n_neighbors
        )
        return predictions.dropna().unionByName(retried)

    def _draw(
        self, ids: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the neighbors drawn (at most k) and their positive labels, per row and bag."""
        n_draws, n_positives = np.zeros((2, len(ids), self.n_bags), np.int32)
        for rank in range(ids.shape[1]):
            row, bag = np.nonzero(n_draws < self.k)
            counts = balanced_counts(ids[row, rank], bag, self.n_bags, self.seed)
            capped_counts = np.minimum(counts, self.k - n_draws[row, bag])
            n_draws[row, bag] += capped_counts
            n_positives[row, bag] += capped_counts * labels[row, rank]
        return n_draws, n_positives
