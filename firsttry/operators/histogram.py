"""Equal-width histograms with densities and cumulative distributions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)


@dataclass(frozen=True)
class Histogram:
    """``n_bins`` equal-width bins from ``low`` to ``high``. The last bin includes ``high``."""

    low: float
    high: float
    n_bins: int

    def count(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value_col: str,
        weight_col: str | None = None,
    ) -> DataFrame:
        """Compute ``n_rows`` per group and non-empty ``bin``, ignoring out-of-range values.

        Rows are weighted by ``weight_col`` if given. ``df`` may be a streaming DataFrame.
        """
        value = col(value_col)
        offset = value - self.low
        span = self.high - self.low
        # Skip redundant scaling, which could round a value just below a bin edge up to the edge.
        bin_index = floor(
            offset if span == self.n_bins else offset * self.n_bins / span
        )
        return (
            df.where(value.between(self.low, self.high))
            .groupBy(
                *keys, least(bin_index, lit(self.n_bins - 1)).cast("int").alias("bin")
            )
            .agg(F.sum(weight_col or lit(1)).alias("n_rows"))
        )

    def distribution(self, counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the empty bins to :meth:`count`'s result, then each bin's ``density`` and ``cdf``."""
        counts_by_bin = map_from_entries(collect_list(struct("bin", "n_rows")))
        all_bins_df = (
            counts_df.groupBy(*keys)
            .agg(counts_by_bin.alias("occupied"), F.sum("n_rows").alias("n_total"))
            .withColumn("bin", explode(sequence(lit(0), lit(self.n_bins - 1))))
            .withColumn("n_rows", coalesce(try_element_at("occupied", "bin"), lit(0)))
        )
        cumulative_count = F.sum("n_rows").over(
            Window.partitionBy(*keys, "n_total").orderBy("bin")
        )
        fraction = col("n_rows") / col("n_total")
        return all_bins_df.select(
            *keys,
            "bin",
            "n_rows",
            (fraction * self.n_bins / (self.high - self.low)).alias("density"),
            (cumulative_count / col("n_total")).alias("cdf"),
        )


# Time to a correct answer in seconds, for individual steps and for per-problem medians.
STEP_DURATION_HISTOGRAM = Histogram(0, 100, 100)
MEDIAN_DURATION_HISTOGRAM = Histogram(0, 25, 15)
