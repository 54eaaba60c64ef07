"""Filter out segments that cannot contain a repeat, and mark duplicates of earlier segments.

Segments are small and numerous, so they are shuffled without their content, in one list per text
chunk and anchor shard. Two segments are considered equal if their 64-bit anchor and content hashes
both match. Each chunk is deduplicated locally before the shuffle, so even a hot anchor sends at most
two unresolved segments per chunk to its shard. The rest are already classified and can be spread
across all shards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, octet_length

from firsttry.llm.batches import (
    to_byte_buffer,
    chunk_slices,
    flatten_lists,
    list_array,
    map_groups,
    map_text_chunks,
    run_starts,
    sort_hashes,
)
from firsttry.llm.pieces import split_segments

SEGMENTS_PER_SHARD = 1 << 19

_SEGMENTS_PER_CHUNK = 1 << 17
_CPU_CACHE_BYTES = 1 << 16
# _TWIN marks the same segment at the same position, coming from a duplicate input row.
_OPEN, _TWIN, _COPY, _CONTESTED = range(4)
_COLUMN_TYPES = {
    "doc_id": "long",
    "version": "int",
    "start": "int",
    "n_windows": "int",
    "anchor": "long",
    "digest": "long",
    "state": "byte",
}
_RESULT_COLUMNS = ("doc_id", "version", "start", "n_windows", "anchor")


def find_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return segments that duplicate an earlier one (``is_copy``) or share an anchor with another.

    ``texts`` must contain ``text`` and its position: ``doc_id``, ``version`` and ``start``. The
    result contains each segment's position, ``n_windows`` and ``anchor``. A duplicate may not be
    flagged as ``is_copy`` if its anchor is also shared with a different segment.
    """
    windows_per_segment = (window - anchor_bytes) // 2 + 1
    n_windows = texts.agg(F.sum(greatest(octet_length("text") - window + 1, lit(0))))
    n_shards = (n_windows.first()[0] or 0) // (
        windows_per_segment * SEGMENTS_PER_SHARD
    ) + 1
    segment_lists = map_text_chunks(
        texts.select("doc_id", "version", "start", "text"),
        partial(
            _partition_chunk,
            window=window,
            anchor_bytes=anchor_bytes,
            n_shards=n_shards,
        ),
        ", ".join(
            [
                "shard long",
                *(f"{name} array<{dtype}>" for name, dtype in _COLUMN_TYPES.items()),
            ]
        ),
        _SEGMENTS_PER_CHUNK * windows_per_segment,
    )
    schema = ", ".join(
        [
            *(f"{name} {_COLUMN_TYPES[name]}" for name in _RESULT_COLUMNS),
            "is_copy boolean",
        ]
    )
    return map_groups(segment_lists, ["shard"], _filter_shard, schema)


def _partition_chunk(
    chunk: pa.RecordBatch, window: int, anchor_bytes: int, n_shards: int
) -> list:
    parts = []
    for row_slice in chunk_slices(chunk["text"], _CPU_CACHE_BYTES):
        batch = split_segments(
            *to_byte_buffer(chunk["text"][row_slice]), window, anchor_bytes
        )
        doc_id, version, start = (
            chunk[name][row_slice].to_numpy()[batch.text]
            for name in _RESULT_COLUMNS[:3]
        )
        parts.append(
            (
                doc_id,
                version,
                start + batch.start,
                batch.n_windows,
                batch.anchor,
                batch.digest,
            )
        )
    segments = dict(zip(_COLUMN_TYPES, map(np.concatenate, zip(*parts))))
    state = segments["state"] = np.full(len(segments["anchor"]), _OPEN, np.int8)
    distinct_idx = _mark_duplicates(segments)
    anchors = segments["anchor"][distinct_idx]
    state[distinct_idx[2:][anchors[2:] == anchors[:-2]]] = _CONTESTED

    shards = (
        segments["anchor"] + (state != _OPEN) * (segments["doc_id"] + segments["start"])
    ) % n_shards
    order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    starts = run_starts(shards[order])
    offsets = np.append(starts, len(order))
    return [
        shards[order[starts]],
        *(list_array(column[order], offsets) for column in segments.values()),
    ]


def _filter_shard(lists: pa.Table) -> list:
    segments = {name: flatten_lists(lists[name]) for name in _COLUMN_TYPES}
    state = segments["state"] = segments["state"].copy()
    distinct_idx = _mark_duplicates(segments)
    shares_anchor = np.diff(segments["anchor"][distinct_idx]) == 0
    state[distinct_idx[1:][shares_anchor]] = state[distinct_idx[:-1][shares_anchor]] = (
        _CONTESTED
    )
    candidate_idx = np.flatnonzero((state == _COPY) | (state == _CONTESTED))
    return [
        *(segments[name][candidate_idx] for name in _RESULT_COLUMNS),
        state[candidate_idx] == _COPY,
    ]


def _mark_duplicates(segments: dict[str, np.ndarray]) -> np.ndarray:
    """Mark duplicates among the ``_OPEN`` segments in place.

    Returns the indices of the remaining ``_OPEN`` segments with a repeated anchor, sorted by anchor.
    """
    order = np.flatnonzero(segments["state"] == _OPEN)
    anchors, anchor_order = sort_hashes(segments["anchor"][order])
    group_sizes = np.diff(run_starts(anchors), append=len(order))
    order = order[anchor_order[np.repeat(group_sizes > 1, group_sizes)]]
    sort_keys = ("start", "version", "doc_id", "digest", "anchor")
    order = order[np.lexsort([segments[name][order] for name in sort_keys])]
    matches_previous = np.array(
        [np.diff(segments[name][order]) == 0 for name in sort_keys]
    )
    segments["state"][order[1:][matches_previous[-2:].all(axis=0)]] = _COPY
    segments["state"][order[1:][matches_previous.all(axis=0)]] = _TWIN
    return order[segments["state"][order] == _OPEN]
