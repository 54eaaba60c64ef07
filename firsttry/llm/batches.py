"""Helpers for running NumPy code on text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from firsttry.workspace import ship_package

CHUNK_BYTES = 1 << 20
CHUNK_ROW_BITS = 12

Schema = str | StructType


def arrow_schema(schema: Schema) -> pa.Schema:
    """Convert a Spark schema to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def with_non_null_elements(schema: str) -> StructType:
    """Parse ``schema`` and mark array elements non-nullable so Spark skips per-value null checks."""
    result = StructType.fromDDL(schema)
    for field in result:
        if isinstance(field.dataType, ArrayType):
            field.dataType = ArrayType(field.dataType.elementType, containsNull=False)
    return result


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: Schema,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to chunks of ``df``.

    Each chunk holds at most ``max_bytes`` in its ``text`` column, or is a single oversized row.
    """
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], max_bytes):
                yield pa.record_batch(list(func(batch[chunk])), schema=output_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: Schema,
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to groups of bounded size."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=output_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Sequence],
    schema: Schema,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``key``."""
    ship_package(left.sparkSession)
    output_schema = arrow_schema(schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(list(func(left_group, right_group)), schema=output_schema)

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, bounded by byte size and row count."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def bounded_slices(sizes: np.ndarray, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Like ``chunk_slices``, but for arbitrary rows given their ``sizes`` in bytes."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + (1 << CHUNK_ROW_BITS))
        yield slice(start, stop)
        start = stop


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def range_indices(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted signed 64-bit hashes and their indices, mostly via the faster ``sort``."""
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[correction], order[correction]
    return sorted_hashes, order


def find_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``keys`` found in the sorted ``table``, and their positions in it."""
    positions = np.searchsorted(table, keys)
    found = np.flatnonzero(len(table) and table.take(positions, mode="clip") == keys)
    return found, positions.take(found)
