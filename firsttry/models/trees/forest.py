"""Single trees, random forests and bagged trees."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, rint, when

from firsttry.models.binning import N_BINS, N_FEATURES, FeatureBins
from firsttry.models.records import to_feature_matrix, from_table, to_table
from firsttry.models.training import (
    TrainingSet,
    prediction_column,
    repartition_for_scoring,
    with_prediction,
)
from firsttry.models.trees.grove import Grove, Pruning
from firsttry.models.trees.growth import TreeParams
from firsttry.models.trees.refinement import refine_leaf_values
from firsttry.models.trees.splits import (
    NODE_BITS,
    NODE_MASK,
    SPLIT_DTYPE,
    TreeRouter,
    compute_child_values,
    concat_sorted_by_key,
)
from firsttry.models.trees.wave import VALUE_QUANTIZATION_STEP, ForestSpec
from firsttry.sources.folders import publishing
from firsttry.workspace import checkpointed, ship_package

# Maximum total leaf count of a forest that is sent to every task (about 130 MB).
MAX_PORTABLE_LEAVES = 2_000_000


@dataclass(frozen=True)
class Forest(TreeParams):
    """An ensemble of ``n_trees`` trees that averages their leaf means or their 0/1 votes."""

    n_trees: int = 100
    vote: bool = False

    @property
    def pruning(self) -> Pruning:
        """The hyperparameters that can also be applied by pruning a larger trained forest."""
        return Pruning(*(getattr(self, name) for name in Pruning._fields))

    @property
    def unpruned(self) -> "Forest":
        """A copy with default pruning. Forests with equal ``unpruned`` grow the same trees."""
        return replace(self, **Forest().pruning._asdict())

    def contains(self, other: "Forest") -> bool:
        """Return whether ``other`` can be obtained by pruning this forest."""
        return (
            self.unpruned == other.unpruned
            and self.max_leaves is None
            and self.n_trees >= other.n_trees
            and self.max_depth >= other.max_depth
            and self.min_split_rows <= other.min_split_rows
        )

    def predict(self, train: TrainingSet, rows: DataFrame) -> DataFrame:
        """Train a forest of any size and score ``rows``.

        If tree growth is unconstrained, leaves left impure by binning are split further on the raw
        feature values. A forest kept small by a leaf cap is sent to every task, which avoids
        shuffling the rows once per tree.
        """
        if not train.n_rows:
            return with_prediction(rows, None)
        if self.pruning.caps_leaves and self._is_small and not self.vote:
            model = self.fit(train)
            values = (
                np.rint(compute_child_values(model.splits) / VALUE_QUANTIZATION_STEP)
                * VALUE_QUANTIZATION_STEP
            )
            repartitioned = repartition_for_scoring(rows, rows.count())
            return with_prediction(repartitioned, model.mean_of(train.spark, values))
        grove = Grove.grow(
            train, [ForestSpec(self, self.n_trees)], store=self.pruning.caps_leaves
        )
        if self._grows_until_pure and train.blurred_rows is not None:
            return self._predict_refined(grove, train, rows)
        scored = rows.join(
            grove.predict(train.blocks_to_score(rows), [self.pruning]), "row_id"
        )
        return with_prediction(scored, scored["predictions"][0])

    def splits(self, train: TrainingSet) -> DataFrame:
        """Train the forest and return its splits as a DataFrame."""
        if not train.n_rows:
            return train.spark.createDataFrame(to_table(np.empty(0, SPLIT_DTYPE)))
        return Grove.grow(train, [ForestSpec(self, self.n_trees)], store=True).splits(
            self.pruning
        )

    def fit(self, train: TrainingSet) -> "PortableForest":
        """Train a forest of bounded size and return it as a model that can be saved."""
        if not self._is_small:
            raise ValueError(
                "This forest may grow too big to be sent to tasks; use predict()."
            )
        if self.vote:
            raise ValueError(
                "Only a regression forest can be sent to tasks; use predict()."
            )
        splits = concat_sorted_by_key(
            from_table(self.splits(train).toArrow(), SPLIT_DTYPE)
        )
        return PortableForest(train.bins, splits)

    @property
    def _is_small(self) -> bool:
        return (
            self.n_trees * (self.max_leaves or 2**self.max_depth) <= MAX_PORTABLE_LEAVES
        )

    @property
    def _grows_until_pure(self) -> bool:
        allowed_overrides = {
            name: getattr(self, name)
            for name in ("n_trees", "vote", "sample_share", "seed")
        }
        return self == Forest(**allowed_overrides)

    def _predict_refined(
        self, grove: Grove, train: TrainingSet, rows: DataFrame
    ) -> DataFrame:
        def to_vote(value: Column) -> Column:
            quantized = rint(value / VALUE_QUANTIZATION_STEP) * VALUE_QUANTIZATION_STEP
            return (value > 0.5).cast("double") if self.vote else quantized

        @arrow_udf("int")
        def get_sample_counts(row_ids: pa.Array, leaves: pa.Array) -> pa.Array:
            return pa.array(
                self.draws(row_ids.to_numpy(), leaves.to_numpy() >> NODE_BITS), "int32"
            )

        value = col("value_0")
        leaf = col("leaf")
        is_tracer = col("is_tracer")
        is_splittable = (
            (value > 0)
            & (value < 1)
            & (leaf.bitwiseAND(NODE_MASK) < 1 << self.max_depth)
        )
        group_keys = [col("row_id"), is_tracer, when(is_splittable, leaf).alias("leaf")]
        blocks = train.blocks_to_score(rows, train.blurred_rows)
        leaf_votes = grove.sum_leaves(
            blocks, [self.pruning], group_keys, [F.sum(to_vote(value)).alias("votes")]
        )

        rows_to_refine = leaf_votes.where(~is_tracer & leaf.isNotNull())
        train_points = checkpointed(
            leaf_votes.where(is_tracer & leaf.isNotNull())
            .join(rows_to_refine.select("leaf").distinct(), "leaf", "semi")
            .join(train.blurred_rows, "row_id")
            .withColumn("times", get_sample_counts("row_id", leaf))
            .groupBy("leaf", "features")
            .agg(F.sum("times").alias("weight"), expr("sum(times * label) AS ones"))
            .where(col("weight") > 0)
        )
        queries = checkpointed(
            rows_to_refine.join(train_points, "leaf", "semi").join(rows, "row_id")
        )
        refined = queries.join(
            refine_leaf_values(train_points, queries), ["leaf", "features"]
        )
        vote_deltas = refined.select("row_id", to_vote(col("value")) - col("votes"))
        votes = (
            leaf_votes.where(~is_tracer)
            .select("row_id", "votes")
            .union(vote_deltas)
            .groupBy("row_id")
        )
        scored = rows.join(votes.agg(F.sum("votes").alias("votes")), "row_id")
        return with_prediction(scored, col("votes") / self.n_trees)


@dataclass(frozen=True)
class PortableForest:
    """A fitted regression forest that scores batch or streaming rows without a shuffle."""

    bins: FeatureBins
    splits: np.ndarray

    def prediction(self, spark: SparkSession) -> Column:
        """Return the trees' mean prediction for the ``features`` column, preserving nulls."""
        return self.mean_of(spark, compute_child_values(self.splits))

    def mean_of(self, spark: SparkSession, values: np.ndarray) -> Column:
        """Like :meth:`prediction`, but using the given edge ``values``."""
        if not len(self.splits):
            return lit(None).cast("double")
        router, bins = TreeRouter(self.splits), self.bins
        tree_ids = np.unique(self.splits["key"] >> NODE_BITS)

        def predict_mean(features: np.ndarray) -> np.ndarray:
            binned = bins.apply(features)
            return sum(
                values[router.route(binned, tree_id)] for tree_id in tree_ids
            ) / len(tree_ids)

        return prediction_column(spark, predict_mean)

    def out_of_bag(self, spark: SparkSession, params: TreeParams) -> Column:
        """Return overall and out-of-bag sums of tree outputs for rows sampled using ``params``.

        The struct contains ``total``, the sum over all trees, and ``total_out``, the sum over the
        ``n_trees_out`` trees whose training sample excludes the row.
        """
        router = TreeRouter(self.splits)
        values = compute_child_values(self.splits)
        bins = self.bins
        tree_ids = np.unique(self.splits["key"] >> NODE_BITS)

        @arrow_udf("total double, total_out double, n_trees_out double")
        def sum_tree_outputs(row_ids: pa.Array, features: pa.Array) -> pa.Array:
            binned = bins.apply(to_feature_matrix(features))
            totals = np.zeros((3, len(row_ids)))
            for tree_id in tree_ids:
                output = values[router.route(binned, tree_id)]
                is_out_of_bag = params.draws(row_ids.to_numpy(), tree_id) == 0
                totals += output, output * is_out_of_bag, is_out_of_bag
            return pa.StructArray.from_arrays(
                list(totals), ["total", "total_out", "n_trees_out"]
            )

        ship_package(spark)
        return sum_tree_outputs("row_id", "features")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as the Parquet tables ``splits`` and ``bins``."""
        feature_index, bin_index = np.divmod(np.arange(N_FEATURES * N_BINS), N_BINS)
        bounds = {
            "upper": self.bins.upper.ravel(),
            "typical": self.bins.typical.ravel(),
        }
        bins = pa.table({"feature": feature_index, "bin": bin_index, **bounds})
        with publishing(spark, path) as output_dir:
            for name, table in (("splits", to_table(self.splits)), ("bins", bins)):
                spark.createDataFrame(table).write.parquet(f"{output_dir}/{name}")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PortableForest":
        """Load a saved model from ``path``."""
        bins = spark.read.parquet(f"{path}/bins").toArrow()
        bins = bins.sort_by([("feature", "ascending"), ("bin", "ascending")])
        bounds = (
            bins[name].to_numpy().reshape(-1, N_BINS) for name in ("upper", "typical")
        )
        splits = from_table(spark.read.parquet(f"{path}/splits").toArrow(), SPLIT_DTYPE)
        return PortableForest(FeatureBins(*bounds), concat_sorted_by_key(splits))
