"""Tables range-partitioned by 64-bit hash keys, with batched lookups.

Each row (a page) holds a ``shard``, a short list of keys, and a list of values for every other
column. A null list encodes all zeros, and a single-element list encodes the same value for every
key. Spark processes arrays element by element, so it is cheaper to store keys that share the same
values in their own rows.

Each block sends one request per shard with all its distinct keys for that shard (Brants et al.
2007). Even a hot key that makes up a third of the corpus is requested only once per block, which
keeps the load balanced across shards.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from firsttry.llm.batches import (
    with_non_null_elements,
    find_sorted,
    flatten_lists,
    list_array,
    map_cogroups,
    map_groups,
    lengths_to_offsets,
    run_starts,
    sort_hashes,
)
from firsttry.session import SHUFFLE_CLEANUP_SETTINGS, session_defaults
from firsttry.sources.folders import qualify_path
from firsttry.workspace import resolve_output_folder

# Takes a block's keys and returns an index per key, then the value columns (0 for missing keys).
LookupFn = Callable[[np.ndarray], tuple[np.ndarray, ...]]

_KEYS_PER_PAGE = 1 << 10
_MAX_BUCKETS = 1 << 16

# Parquet v2 delta-encodes the sorted keys, which takes about five bytes per key.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#key.list.element": "false",
}


class ShardedTable:
    """A new table in shared storage, bucketed by ``shard`` so that lookups don't shuffle it.

    The table is dropped from the catalog on exit, but DataFrames returned by ``read`` stay valid.
    """

    def __init__(self, spark: SparkSession, schema: str, n_shards: int):
        self._spark = spark
        self._name = f"shards_{uuid.uuid4().hex}"
        folder = qualify_path(spark, resolve_output_folder(spark, None, "table"))
        writer = (
            spark.createDataFrame([], schema).limit(0).write.options(**_PARQUET_OPTIONS)
        )
        writer = writer.bucketBy(min(n_shards, _MAX_BUCKETS), "shard")
        writer.saveAsTable(self._name, "parquet", path=folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._spark.sql(f"DROP TABLE {self._name}")

    def add(self, pages: DataFrame) -> None:
        """Append ``pages``, filling missing columns with nulls."""
        pages = self.read().limit(0).unionByName(pages, allowMissingColumns=True)
        with session_defaults(self._spark, SHUFFLE_CLEANUP_SETTINGS):
            pages.write.insertInto(self._name)

    def read(self) -> DataFrame:
        """Return the pages added so far."""
        return self._spark.table(self._name)


def group_by_shard(
    shard_keys: np.ndarray, n_shards: int, keys: np.ndarray, *columns: np.ndarray
) -> list:
    """Group ``keys`` and ``columns`` into lists per non-empty shard. ``shard_keys`` must be sorted."""
    shards = ((shard_keys >> 32) + (1 << 31)) * n_shards >> 32
    starts = run_starts(shards)
    return [
        pa.array(shards[starts]),
        *_to_list_arrays(np.append(starts, len(shard_keys)), keys, columns),
    ]


def paged(group: pa.Table, keys: np.ndarray, *columns: np.ndarray) -> list:
    """Split ``keys`` and ``columns`` into pages for storage, each with the group's ``shard``."""
    offsets = np.append(np.arange(0, max(len(keys), 1), _KEYS_PER_PAGE), len(keys))
    return [
        pa.repeat(group["shard"][0], len(offsets) - 1),
        *_to_list_arrays(offsets, keys, columns),
    ]


def split_by_mask(
    mask: np.ndarray, build_rows: Callable[..., list], *columns: np.ndarray
) -> list:
    """Apply ``build_rows`` to the entries where ``mask`` is true, then the rest, and concatenate."""
    index_groups = np.flatnonzero(mask), np.flatnonzero(~mask)
    parts = (
        build_rows(*(column.take(indices) for column in columns))
        for indices in index_groups
    )
    return [pa.concat_arrays(pair) for pair in zip(*parts)]


def flatten_entries(
    rows: pa.Table, key_column: str, *value_columns: str
) -> list[np.ndarray]:
    """Flatten the key lists of ``rows`` and expand each value column to one value per key."""
    lengths = _list_lengths(rows[key_column])
    return [
        _expand_values(rows[name], lengths) for name in (key_column, *value_columns)
    ]


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys and the per-key sums of each column."""
    keys, order = sort_hashes(keys)
    starts = run_starts(keys)
    return keys[starts], *(
        np.add.reduceat(column.take(order), starts) for column in columns
    )


def find_hashes(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``keys`` in a ``table`` of distinct hashes, returning positions and a found mask.

    Hashes are uniformly distributed, so most can be addressed directly by their high bits. Only
    entries that collide on those bits need a fallback search.
    """
    if not len(table):
        return np.zeros(len(keys), np.intp), np.zeros(len(keys), bool)
    low = int(table.min())
    high = int(table.max())
    indices = np.arange(len(table), dtype=np.int32)
    shift = ((high - low) // (4 * len(table))).bit_length()
    slots = (table >> shift) - (low >> shift)
    slot_to_index = np.zeros((high >> shift) - (low >> shift) + 1, np.int32)
    slot_to_index[slots] = indices
    collisions = np.flatnonzero(slot_to_index.take(slots) != indices)
    del slots, indices
    positions = slot_to_index.take(
        (keys >> shift) - (low >> shift), mode="clip"
    ).astype(np.intp)
    is_found = table.take(positions) == keys
    misses, (collided_keys, order) = np.flatnonzero(~is_found), sort_hashes(
        table.take(collisions)
    )
    found, ranks = find_sorted(collided_keys, keys.take(misses))
    positions[misses[found]], is_found[misses[found]] = collisions[order[ranks]], True
    return positions, is_found


def map_with_lookups(
    blocks: DataFrame,
    table: DataFrame,
    n_shards: int,
    get_keys: Callable[[pa.Table], np.ndarray],
    process_block: Callable[[pa.Table, LookupFn], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``process_block`` to each ``block``, with a lookup function for its ``get_keys`` keys."""
    value_types = {
        name: dtype for name, dtype in table.dtypes if name not in ("shard", "key")
    }

    def build_requests(block: pa.Table) -> list:
        keys = np.sort(get_keys(block))
        keys = keys.take(run_starts(keys))
        shards, key_lists = group_by_shard(keys, n_shards, keys)
        return [np.full(len(shards), block["block"][0].as_py()), shards, key_lists]

    def serve_requests(requests: pa.Table, pages: pa.Table) -> list:
        keys = flatten_lists(pages["key"])
        n_keys = _list_lengths(requests["key"])
        positions, is_found = find_hashes(keys, flatten_lists(requests["key"]))
        offsets, columns = lengths_to_offsets(n_keys), []
        for lists in (pages[name] for name in value_types):
            if lists.null_count == len(lists) or not len(keys):
                columns.append(pa.nulls(len(requests), lists.type))
                continue
            values = _expand_values(lists, _list_lengths(pages["key"])).take(positions)
            values[~is_found] = 0
            columns.append(list_array(values, offsets))
        return [requests["block"], requests["shard"], n_keys, *columns]

    def handle_responses(block: pa.Table, responses: pa.Table) -> Sequence:
        def lookup(keys: np.ndarray) -> tuple[np.ndarray, ...]:
            (keys, order), index = sort_hashes(keys), np.zeros(len(keys), np.int32)
            index[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
            del keys, order
            sorted_responses = responses.sort_by("shard")
            columns = (
                _expand_values(
                    sorted_responses[name], sorted_responses["n_keys"].to_numpy()
                )
                for name in value_types
            )
            return index, *columns

        return process_block(block, lookup)

    request_schema = "block long, shard long, key array<long>"
    response_schema = ", ".join(
        ["block long, shard long, n_keys int", *map(" ".join, value_types.items())]
    )
    requests = map_groups(
        blocks, ["block"], build_requests, with_non_null_elements(request_schema)
    )
    responses = map_cogroups(
        requests,
        table,
        "shard",
        serve_requests,
        with_non_null_elements(response_schema),
    )
    return map_cogroups(blocks, responses, "block", handle_responses, schema)


def _to_list_arrays(
    offsets: np.ndarray, keys: np.ndarray, columns: Sequence[np.ndarray]
) -> list:
    lists = [list_array(keys, offsets)]
    for values in columns:
        if len(values) and (values == values[0]).all():
            lists.append(
                list_array(values[: len(offsets) - 1], np.arange(len(offsets)))
            )
        else:
            lists.append(list_array(values, offsets))
    return lists


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def _expand_values(lists: pa.ChunkedArray, key_counts: np.ndarray) -> np.ndarray:
    """Decode ``lists`` into a flat array with one value per key, given each row's key count."""
    if lists.null_count:
        lists = lists.fill_null(pa.scalar([0], lists.type))
    values = flatten_lists(lists)
    value_counts = _list_lengths(lists)
    constant_rows = np.flatnonzero(value_counts != key_counts)
    if not len(constant_rows):
        return values
    repeats = np.ones(len(values), np.intp)
    repeats[lengths_to_offsets(value_counts)[constant_rows]] = key_counts[constant_rows]
    return values.repeat(repeats)
