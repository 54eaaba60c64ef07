"""Rows packed into binary blocks of NumPy records, for learners that make many passes."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from firsttry.models.records import list_table_schema, table_schema, to_table
from firsttry.settings import BLOCK_ROWS, MERGE_FAN_IN
from firsttry.workspace import checkpointed, ship_package

MIN_PARTITIONS = 2
# Until partitions reach full size, each holds about this many rows times the partition count.
PARTITION_GROWTH_ROWS = 1500
BLOCKS_PER_PARTITION = 8

# Blocks are stored in NumPy's memory layout to allow zero-copy reads.
_BLOCK_SCHEMA = StructType().add("block", "binary")


@dataclass(frozen=True)
class Blocks:
    """A checkpointed DataFrame in which each row holds a bounded number of ``dtype`` records."""

    frame: DataFrame
    dtype: np.dtype
    n_rows: int
    n_partitions: int

    @staticmethod
    def pack(
        df: DataFrame,
        n_rows: int,
        dtype: np.dtype,
        encode: Callable[[pa.RecordBatch], np.ndarray],
    ) -> "Blocks":
        """Repartition ``df`` evenly by its unique ``row_id`` and ``encode`` the rows as records.

        Block contents depend only on the data, so they are identical on any cluster.
        """
        spark = df.sparkSession
        block_rows = BLOCK_ROWS.value(spark)
        n_small_partitions = math.isqrt(n_rows // PARTITION_GROWTH_ROWS)
        n_full_partitions = n_rows // (block_rows * BLOCKS_PER_PARTITION)
        n_partitions = max(MIN_PARTITIONS, n_small_partitions, n_full_partitions)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer = np.empty(0, dtype)
            for batch in batches:
                buffer = np.concatenate([buffer, encode(batch)])
                while len(buffer) > block_rows:
                    yield _to_record_batch(buffer[:block_rows])
                    buffer = buffer[block_rows:]
            if len(buffer):
                yield _to_record_batch(buffer)

        ship_package(spark)
        partitioned_df = df.repartition(n_partitions, "row_id").sortWithinPartitions(
            "row_id"
        )
        blocks_df = checkpointed(partitioned_df.mapInArrow(build_blocks, _BLOCK_SCHEMA))
        return Blocks(blocks_df, dtype, n_rows, n_partitions)

    def rewrite(self, transform: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Return a lazy DataFrame with ``transform`` applied to every block."""
        dtype = self.dtype

        def transform_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches, dtype):
                yield _to_record_batch(transform(block))

        return self.frame.mapInArrow(transform_blocks, _BLOCK_SCHEMA)

    def scatter(
        self,
        emit_groups: Callable[[np.ndarray], Iterable[pa.RecordBatch]],
        result_dtype: np.dtype,
    ) -> DataFrame:
        """Flat-map each block with ``emit_groups`` into grouped lists of ``result_dtype`` records."""
        dtype = self.dtype

        def scatter_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches, dtype):
                yield from emit_groups(block)

        return self.frame.mapInArrow(scatter_blocks, list_table_schema(result_dtype))

    def fold(
        self,
        aggregate: Callable[[Iterator[np.ndarray]], np.ndarray],
        result_dtype: np.dtype,
    ) -> DataFrame:
        """Apply ``aggregate`` to each partition's blocks and return its records as rows."""
        dtype = self.dtype

        def fold_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from to_table(aggregate(_iter_blocks(batches, dtype))).to_batches(
                1 << 16
            )

        return self.frame.mapInArrow(fold_blocks, table_schema(result_dtype))

    def in_partitions_of(self, target_rows: int) -> "Blocks":
        """Coalesce partitions if they hold fewer than ``target_rows`` rows each."""
        n_partitions = min(
            self.n_partitions, max(MIN_PARTITIONS, self.n_rows // target_rows)
        )
        return Blocks(
            self.frame.coalesce(n_partitions), self.dtype, self.n_rows, n_partitions
        )

    def for_many_passes(self, min_task_rows: int, max_task_rows: int) -> "Blocks":
        """Coalesce partitions to balance work across cores, within the given rows-per-task bounds."""
        n_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * math.ceil(self.n_rows / (n_cores * max_task_rows))
        return self.in_partitions_of(max(min_task_rows, self.n_rows // n_tasks))

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum the fixed-size array from ``block_fn`` over all blocks, as a flat array of doubles.

        Uses tree aggregation, so each task and the driver merge about ``MERGE_FAN_IN`` partial sums.
        """
        fan_in = MERGE_FAN_IN.value(self.frame.sparkSession)
        partial_sums = self.frame.mapInArrow(
            _make_partition_aggregator(block_fn, self.dtype), _BLOCK_SCHEMA
        )
        n_sums = self.n_partitions
        while n_sums > fan_in:
            n_sums = math.ceil(n_sums / fan_in)
            shuffled = partial_sums.withColumn(
                "group", spark_partition_id()
            ).repartition(n_sums, "group")
            partial_sums = shuffled.mapInArrow(
                _make_partition_aggregator(np.asarray, np.float64), _BLOCK_SCHEMA
            )
        return sum(np.frombuffer(row.block) for row in partial_sums.collect())


def _to_record_batch(block: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"block": [block.tobytes()]})


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch["block"]:
            yield np.frombuffer(block.as_buffer(), dtype)


def _make_partition_aggregator(
    block_fn: Callable[[np.ndarray], np.ndarray], dtype: np.dtype
) -> Callable:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_results = map(block_fn, _iter_blocks(batches, dtype))
        if (first := next(block_results, None)) is not None:
            yield _to_record_batch(
                sum(block_results, first).astype(np.float64, copy=False)
            )

    return sum_partition
