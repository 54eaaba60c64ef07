"""Quantile binning of features into one-byte indices, whose edges are candidate tree splits."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firsttry.models.records import (
    to_feature_matrix,
    fields_from_list_table,
    list_table_schema,
    find_run_starts,
    runs_to_list_batch,
)
from firsttry.schema import FEATURES
from firsttry.settings import GROUP_ROWS
from firsttry.workspace import checkpointed, ship_package

N_FEATURES = len(FEATURES)
N_BINS = 256

# Approximate number of rows a task buffers before computing value counts.
CHUNK_ROWS = 1 << 17

_VALUE_COUNT = np.dtype([("value", "f8"), ("count", "i8")])


@dataclass(frozen=True)
class FeatureBins:
    """The ``upper`` bound and a representative (``typical``) value for each feature and bin."""

    upper: np.ndarray
    typical: np.ndarray

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Map a feature matrix to bin indices."""
        columns = list(map(np.searchsorted, self.upper, features.T))
        return np.column_stack(columns).astype(np.uint8)


def fit_bins(df: DataFrame, n_bins: int = N_BINS) -> FeatureBins:
    """Fit at most ``n_bins`` quantile bins per feature, using exact value counts over all rows.

    Each value is binned by the mean of its quantile over all rows and its quantile over distinct
    values. Bins are therefore narrow where the data is dense, and a feature with at most
    ``n_bins`` / 2 distinct values gets one bin per value, however rare.
    """
    if not 2 <= n_bins <= N_BINS:
        raise ValueError(f"The number of bins must be from 2 to {N_BINS}.")
    ship_package(df.sparkSession)
    ranges = checkpointed(_count_values_by_range(df.select("features")))
    sizes = ranges.select("group", "n_rows", "n_values").toArrow()
    groups, *counts = (column.to_numpy() for column in sizes.columns)
    sizes = np.zeros((groups.max(initial=0) // N_FEATURES + 1, N_FEATURES, 2), np.int64)
    sizes.reshape(-1, 2)[groups] = np.column_stack(counts)
    compute_bounds = partial(
        _compute_bin_bounds, sizes.cumsum(axis=0) - sizes, sizes.sum(axis=0), n_bins
    )
    nonempty_bins = (
        ranges.mapInArrow(
            compute_bounds, "feature long, bin long, low double, high double"
        )
        .groupBy("feature", "bin")
        .agg(F.min("low"), F.max("high"))
        .collect()
    )
    bin_min = np.full((N_FEATURES, N_BINS + 1), np.inf)
    bin_max = np.full((N_FEATURES, N_BINS), np.finfo(float).min)
    for feature, bin_idx, low, high in nonempty_bins:
        bin_min[feature, bin_idx], bin_max[feature, bin_idx] = low, high
    # Place each bin edge midway between the largest value up to that bin and the next value.
    running_max = np.maximum.accumulate(bin_max, axis=1)
    next_min = np.minimum.accumulate(bin_min[:, :0:-1], axis=1)[:, ::-1]
    midpoints = running_max / 2 + next_min / 2
    return FeatureBins(
        np.where(midpoints < next_min, midpoints, np.nextafter(next_min, -np.inf)),
        running_max,
    )


def _count_values_by_range(rows: DataFrame) -> DataFrame:
    """Return each feature's sorted distinct values and counts, as one row of arrays per range.

    ``group`` is the range index times ``N_FEATURES``, plus the feature index. Each range covers
    about ``GROUP_ROWS`` rows. Range bounds are sampled and only affect how work is partitioned.
    """
    n_rows = rows.count()
    rows_per_range = GROUP_ROWS.value(rows.sparkSession)
    bounds = np.empty((N_FEATURES, 0))
    if n_rows > rows_per_range:
        step = math.isqrt(rows_per_range) // 8 + 1
        sample = rows.sample(step / rows_per_range, seed=0).toArrow()
        bounds = np.sort(to_feature_matrix(sample["features"]), axis=0)[step::step].T

    def merge_counts(table: pa.Table) -> pa.Table:
        values, counts = fields_from_list_table(table, _VALUE_COUNT).values()
        order = values.argsort(kind="stable")
        starts = find_run_starts(values[order])
        fields = {
            "value": values[order[starts]],
            "count": np.add.reduceat(counts[order], starts),
        }
        row = runs_to_list_batch(
            table["group"][:1].to_numpy(), np.array([0, len(starts)]), fields
        )
        sizes = {"n_rows": [counts.sum()], "n_values": [len(starts)]}
        return pa.table(dict(zip(row.column_names, row.columns)) | sizes)

    partial_counts = rows.mapInArrow(
        partial(_count_values, bounds), list_table_schema(_VALUE_COUNT)
    )
    merged_schema = (
        list_table_schema(_VALUE_COUNT).add("n_rows", "long").add("n_values", "long")
    )
    return partial_counts.groupBy("group").applyInArrow(merge_counts, merged_schema)


def _count_values(bounds: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator:
    """Pre-aggregate value counts per chunk, so a frequent value is shuffled only once per chunk."""
    batches = iter(batches)
    for first_batch in batches:
        chunk = [to_feature_matrix(first_batch["features"])]
        while (
            sum(map(len, chunk)) < CHUNK_ROWS
            and (batch := next(batches, None)) is not None
        ):
            chunk.append(to_feature_matrix(batch["features"]))
        for feature, column in enumerate(np.concatenate(chunk).T):
            # Adding zero normalizes -0.0 to 0.0.
            values, counts = np.unique(column + 0.0, return_counts=True)
            groups = bounds[feature].searchsorted(values) * N_FEATURES + feature
            starts = find_run_starts(groups)
            fields = {"value": values, "count": counts}
            yield runs_to_list_batch(
                groups[starts], np.append(starts, len(values)), fields
            )


def _compute_bin_bounds(
    before: np.ndarray,
    totals: np.ndarray,
    n_bins: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum and maximum value for each range and bin.

    ``before`` holds the cumulative row and distinct-value counts of the preceding ranges.
    """
    for batch in batches:
        for group, *arrays in zip(
            batch["group"].to_pylist(), batch["value"], batch["count"]
        ):
            range_idx, feature = divmod(group, N_FEATURES)
            values, counts = (array.values.to_numpy() for array in arrays)
            local_ranks = counts.cumsum() - counts, np.arange(len(values))
            quantiles = map(
                np.divide,
                map(np.add, before[range_idx, feature], local_ranks),
                totals[feature],
            )
            bins = (sum(quantiles) / 2 * n_bins).astype(np.int64)
            starts = find_run_starts(bins)
            keys = {"feature": np.full(len(starts), feature), "bin": bins[starts]}
            bin_bounds = {
                "low": values[starts],
                "high": np.maximum.reduceat(values, starts),
            }
            yield pa.record_batch(keys | bin_bounds)
