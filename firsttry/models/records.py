"""Conversions between numpy structured arrays (records) and Arrow tables.

A table holds either one record per row, or a group of records per row with a list column per field.
The list layout suits many narrow records that share a key, because Spark sorts and shuffles the key
only once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from firsttry.schema import FEATURES


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int = 0
) -> np.ndarray:
    """Return ``values`` at ``indices``, which must be valid. Bounds checks would triple the cost."""
    return values.take(indices, axis, None, "wrap")


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array. The first field sets its length; omitted fields are zero-filled."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def to_table(records: np.ndarray) -> pa.Table:
    """Convert records to an Arrow table with one column per field."""
    return pa.table({name: records[name] for name in records.dtype.names})


def from_table(table: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Convert an Arrow table to records. Fields with no matching column are zero-filled."""
    names = [name for name in dtype.names if name in table.column_names]
    return make_records(dtype, **{name: table[name].to_numpy() for name in names})


def table_schema(dtype: np.dtype) -> StructType:
    """Return the Spark schema of :func:`to_table`'s output."""
    return from_arrow_schema(to_table(np.empty(0, dtype)).schema)


def to_list_batch(groups: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Collect records into one row per distinct value in ``groups``, keyed by ``group``.

    Each field becomes an array column, or a ``binary`` column if it holds unsigned bytes.
    """
    order = groups.argsort(kind="stable")
    starts = find_run_starts(groups[order])
    fields = {name: records[name].take(order, 0) for name in records.dtype.names}
    return runs_to_list_batch(
        groups[order[starts]], np.append(starts, len(records)), fields
    )


def runs_to_list_batch(
    groups: np.ndarray, offsets: np.ndarray, fields: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Like :func:`to_list_batch`, for ``fields`` split by ``offsets`` into one run per group."""
    list_columns = {
        name: _to_list_array(values, offsets.astype(np.int32))
        for name, values in fields.items()
    }
    return pa.record_batch({"group": groups.astype(np.int64), **list_columns})


def from_list_table(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Flatten the rows produced by :func:`to_list_batch` into a single array of records."""
    return make_records(dtype, **fields_from_list_table(table, dtype))


def fields_from_list_table(table: pa.Table, dtype: np.dtype) -> dict[str, np.ndarray]:
    """Like :func:`from_list_table`, but return a separate array for each field."""
    return {
        name: _flatten_list_array(table[name]).reshape(-1, *dtype[name].shape)
        for name in dtype.names
    }


def list_table_schema(dtype: np.dtype) -> StructType:
    """Return the Spark schema of :func:`to_list_batch`'s output."""
    return from_arrow_schema(
        to_list_batch(np.empty(0, np.int64), np.empty(0, dtype)).schema
    )


def to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of feature arrays to a matrix, skipping null rows."""
    values = pa.chunked_array(features).combine_chunks().flatten()
    return values.to_numpy().reshape(-1, len(FEATURES))


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    if values.ndim > 1:
        values, offsets = values.ravel(), offsets * values.shape[1]
    if values.dtype != np.uint8:
        return pa.ListArray.from_arrays(offsets, values)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _flatten_list_array(column: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_nested(column.type):
        return pc.list_flatten(column).to_numpy()
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)
