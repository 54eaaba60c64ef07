"""Many-to-one left joins against lookup tables that have one row per key.

Each table's size is estimated first. Small tables are broadcast. Larger ones use a shuffle join in
which hot keys are salted, so that a skewed key does not overload a single task.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from firsttry.operators.frames import join_null_safe, union_all
from firsttry.settings import BROADCAST_BYTES

HOT_KEY_THRESHOLD = 0.001
SALT_BUCKETS = 512
ROW_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class JoinStrategy:
    """How to join on ``key``: a broadcast join, or a shuffle join that salts keys in ``hot_hashes``.

    A strategy can be reused for other tables with the same keys, as in iterative jobs.
    """

    key: str
    broadcast: bool
    hot_hashes: tuple[int, ...] = ()

    def join(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join ``lookup_df`` to ``df``. Unmatched rows get nulls in the lookup columns."""
        if self.broadcast:
            return join_null_safe(df, F.broadcast(lookup_df), [self.key], "left")
        is_hot = xxhash64(self.key).isin(list(self.hot_hashes))
        # Salt by input partition ID: it spreads even identical rows and is stable across retries.
        salt = when(is_hot, spark_partition_id() % SALT_BUCKETS).otherwise(0)
        all_salts = sequence(lit(0), when(is_hot, SALT_BUCKETS - 1).otherwise(0))
        return join_null_safe(
            df.withColumn("_salt", salt),
            lookup_df.withColumn("_salt", explode(all_salts)).hint("merge"),
            [self.key, "_salt"],
            "left",
        ).drop("_salt")


def choose_join_strategies(
    df: DataFrame, lookup_tables: Mapping[str, DataFrame]
) -> dict[str, JoinStrategy]:
    """Choose a join strategy for each lookup table, keyed by join column, from its estimated size."""
    broadcast_threshold = BROADCAST_BYTES.value(df.sparkSession)
    sizes_df = union_all(
        lookup_df.select(
            lit(key).alias("key"), _estimate_row_bytes(lookup_df).alias("bytes")
        )
        for key, lookup_df in lookup_tables.items()
    )
    table_bytes = dict(sizes_df.groupBy("key").sum("bytes").collect())
    return {
        key: (
            JoinStrategy(key, broadcast=True)
            if table_bytes.get(key, 0) <= broadcast_threshold
            else JoinStrategy(
                key, broadcast=False, hot_hashes=_find_hot_key_hashes(df, key)
            )
        )
        for key in lookup_tables
    }


def join_lookup_tables(
    df: DataFrame, lookup_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join each lookup table, keyed by its join column, using null-safe equality.

    Every table is read twice, so checkpoint those that are expensive to compute.
    """
    # Run broadcast joins first, so that key columns that are no longer needed are not shuffled.
    for strategy in sorted(
        choose_join_strategies(df, lookup_tables).values(),
        key=lambda x: not x.broadcast,
    ):
        df = strategy.join(df, lookup_tables[strategy.key])
    return df


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row of numeric, string and numeric array columns."""
    string_sizes = [
        octet_length(name) for name, dtype in df.dtypes if dtype == "string"
    ]
    array_sizes = [
        16 + 8 * F.size(name) for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    fixed_size = lit(ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("bigint")
    return sum(
        (coalesce(size, lit(0)) for size in string_sizes + array_sizes), fixed_size
    )


def _find_hot_key_hashes(df: DataFrame, key: str) -> tuple[int, ...]:
    """Return at most 1 / HOT_KEY_THRESHOLD hashes, including those of all keys above that frequency."""
    hashes_df = df.select(xxhash64(key).alias("hash"))
    return tuple(hashes_df.freqItems(["hash"], HOT_KEY_THRESHOLD).first()[0])
