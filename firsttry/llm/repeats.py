"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A single BWT of the corpus would need a full pass for every byte of a match. Instead, texts are
first split into segments such that identical windows share an anchor (see ``pieces``):

1. Segments are prefiltered (see ``sifting``). A segment with a unique anchor contains no repeats.
   Identical segments are deduplicated, keeping the earliest, so a passage with a billion copies is
   indexed only once.
2. Distinct segments with the same anchor go to the same bucket. A BWT is built for each shard of
   the bucket, and the BWTs are merged. A suffix interval whose common prefix spans a full window
   is a repeated substring, and all occurrences except the earliest are removed.
3. A skewed anchor, with too many distinct segments for one bucket, has its segments split into
   single windows, which the prefilter can deduplicate on its own.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from firsttry.llm import bwt
from firsttry.llm.batches import (
    binary_array,
    to_byte_buffer,
    flatten_lists,
    list_array,
    map_groups,
    map_text_chunks,
    lengths_to_offsets,
    range_indices,
    run_starts,
)
from firsttry.llm.corpus import sanitize_text
from firsttry.llm.scratch import ScratchSpace, compact_partitions, materialize
from firsttry.llm.sifting import find_candidate_segments

WINDOW_BYTES = 100
SEGMENTS_PER_BUCKET = 1 << 11
SHARDS_PER_BUCKET = 4
# An anchor is split when its segment count exceeds this multiple of the target bucket size.
SKEW_FACTOR = 4

_BUCKETS_PER_TASK = 8
_TEXT_KEY = ["doc_id", "version"]
_POSITION_KEY = [*_TEXT_KEY, "start"]
_WINDOWS_SCHEMA = "doc_id long, version int, start int, n_windows int"
_SHARD_SCHEMA = (
    "bucket long, bwt binary, "
    "doc_id array<long>, version array<int>, start array<int>, n_windows array<int>"
)
_REMOVAL_SCHEMA = "spans array<struct<start: int, stop: int>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    segments_per_bucket: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Substrings may overlap, are matched against the original input, and never span documents. For
    each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets, and
    the ``kept`` bytes.

    Nothing is removed from null, empty or short texts. Duplicate rows count as one document and get
    identical results; different texts with the same id are ordered by hash. Rows with a null id are
    excluded from matching and kept intact. ``segments_per_bucket`` controls task size and does not
    affect the result.
    """
    return _remove_repeated_spans(
        docs, window, segments_per_bucket, whole_characters=False
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "cut.spans",
        "cut.kept",
    )


def with_deduplicated_text(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated as in ``remove_repeats``.

    Partially removed multi-byte characters are dropped entirely. Null texts stay null.
    """
    text = when(col("row.text").isNotNull(), col("cut.kept").cast("string"))
    rows = _remove_repeated_spans(
        docs, window, SEGMENTS_PER_BUCKET, whole_characters=True
    )
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def _remove_repeated_spans(
    docs: DataFrame, window: int, segments_per_bucket: int, whole_characters: bool
) -> DataFrame:
    rows = docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(sanitize_text()).alias("version"),
        sanitize_text().cast("binary").alias("text"),
    )
    texts = rows.drop("row").where(col("doc_id").isNotNull())
    with ScratchSpace(docs.sparkSession) as scratch:
        repeated = _find_repeated_windows(texts, window, segments_per_bucket, scratch)
        stop = col("start") + col("n_windows") + (window - 1)
        byte_ranges = repeated.groupBy(*_TEXT_KEY).agg(
            collect_list("start").alias("starts"), collect_list(stop).alias("stops")
        )
        byte_ranges = materialize(compact_partitions(byte_ranges))

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_ranges(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        return _remove_byte_ranges(texts, starts, stops, whole_characters)

    return rows.join(byte_ranges, _TEXT_KEY, "left").withColumn(
        "cut", remove_ranges("text", "starts", "stops")
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, segments_per_bucket: int, scratch: ScratchSpace
) -> DataFrame:
    """Return runs of consecutive windows that also occur earlier in the corpus."""
    with_start = texts.withColumn("start", lit(0))
    candidates = scratch.store(
        find_candidate_segments(with_start, window, anchor_bytes=-(-window // 3))
    )
    unresolved = candidates.where(~col("is_copy"))
    unresolved = unresolved.join(
        scratch.summary(unresolved.groupBy("anchor").count()), "anchor"
    )
    unresolved = scratch.store(_with_segment_text(unresolved, texts, window))

    is_skewed = col("count") > SKEW_FACTOR * segments_per_bucket
    if not (skewed := unresolved.where(is_skewed)).isEmpty():
        candidates = candidates.union(
            find_candidate_segments(skewed, window, anchor_bytes=window)
        )
    duplicates = candidates.where("is_copy").select(*_POSITION_KEY, "n_windows")
    return duplicates.union(
        _merge_shards(unresolved.where(~is_skewed), window, segments_per_bucket)
    )


def _with_segment_text(pieces: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add each segment's ``text``, joining each document to all of its segments in a single row."""

    def extract_segments(chunk: pa.RecordBatch) -> list:
        data, offsets = to_byte_buffer(chunk["text"])
        text_idx = pc.list_parent_indices(chunk["pieces"]).to_numpy()
        start, n_windows, anchor, count = chunk["pieces"].flatten().flatten()
        lengths = n_windows.to_numpy() + window - 1
        content = data[range_indices(offsets[text_idx] + start.to_numpy(), lengths)]
        keys = [chunk[name].take(text_idx) for name in _TEXT_KEY]
        return [
            *keys,
            start,
            n_windows,
            anchor,
            count,
            binary_array(content, lengths_to_offsets(lengths)),
        ]

    segment = struct("start", "n_windows", "anchor", "count")
    segments_by_doc = pieces.groupBy(*_TEXT_KEY).agg(
        collect_list(segment).alias("pieces")
    )
    schema = f"{_WINDOWS_SCHEMA}, anchor long, count long, text binary"
    return map_text_chunks(
        texts.join(segments_by_doc, _TEXT_KEY), extract_segments, schema
    )


def _merge_shards(
    pieces: DataFrame, window: int, segments_per_bucket: int
) -> DataFrame:
    def hash_partition(key: str, n_partitions: int) -> Column:
        return pmod(xxhash64(key), lit(n_partitions))

    n_buckets = pieces.count() // segments_per_bucket + 1
    bucketed = pieces.select(
        hash_partition("anchor", n_buckets).alias("bucket"),
        hash_partition("doc_id", SHARDS_PER_BUCKET).alias("shard"),
        *_POSITION_KEY,
        "n_windows",
        "text",
    )
    # The data is small but CPU-intensive, so don't let Spark size the partitions by bytes.
    n_tasks = n_buckets // _BUCKETS_PER_TASK + 1
    bucketed = bucketed.repartition(n_tasks, "bucket", "shard")
    shards = map_groups(
        bucketed, ["bucket", "shard"], _compute_shard_bwt, _SHARD_SCHEMA
    )
    shards = shards.repartition(n_tasks, "bucket")
    return map_groups(
        shards,
        ["bucket"],
        partial(_find_repeats_in_bucket, window=window),
        _WINDOWS_SCHEMA,
    )


def _compute_shard_bwt(pieces: pa.Table) -> list:
    shard_bwt = bwt.compute_bwt(*to_byte_buffer(pieces["text"]))
    offsets = np.array([0, len(pieces)])
    list_columns = [
        list_array(pieces[name].to_numpy(), offsets)
        for name in [*_POSITION_KEY, "n_windows"]
    ]
    return [pieces["bucket"][:1], [shard_bwt.tobytes()], *list_columns]


def _find_repeats_in_bucket(shards: pa.Table, window: int) -> list:
    doc_id, version, start, n_windows = (
        flatten_lists(shards[name]) for name in [*_POSITION_KEY, "n_windows"]
    )
    merged = bwt.merge_bwts(
        [np.frombuffer(x, np.uint8) for x in shards["bwt"].to_pylist()], window
    )

    matches_previous = merged.common >= window
    in_interval = np.flatnonzero(
        matches_previous | np.append(matches_previous[1:], False)
    )
    interval_id = np.cumsum(~matches_previous[in_interval])
    segment_idx = merged.string[in_interval]
    offset = n_windows[segment_idx] + (window - 1) - merged.length[in_interval]
    positions = np.column_stack([doc_id, version, start])
    rank = np.unique(positions, axis=0, return_inverse=True)[1].ravel()[segment_idx]
    is_repeat = (
        rank > np.minimum.reduceat(rank, run_starts(interval_id))[interval_id - 1]
    )

    repeats = np.sort(segment_idx[is_repeat].astype(np.int64) << 32 | offset[is_repeat])
    runs = run_starts(repeats - np.arange(len(repeats)))
    segment_idx, offset = np.divmod(repeats[runs], 1 << 32)
    return [
        doc_id[segment_idx],
        version[segment_idx],
        start[segment_idx] + offset,
        np.diff(runs, append=len(repeats)),
    ]


def _remove_byte_ranges(
    texts: pa.Array, starts: pa.Array, stops: pa.Array, whole_characters: bool
) -> pa.Array:
    all_spans, all_kept = [], []
    for text, text_starts, text_stops in zip(texts, starts, stops):
        text, spans = text.as_py(), []
        if text_starts.is_valid:
            sorted_starts = np.sort(text_starts.values)
            sorted_stops = np.sort(text_stops.values)
            gaps = np.flatnonzero(sorted_starts[1:] > sorted_stops[:-1])
            spans = list(
                zip(
                    sorted_starts[np.append(0, gaps + 1)],
                    sorted_stops[np.append(gaps, -1)],
                )
            )
        boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
        parts = [
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        if whole_characters and spans:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        all_spans.append(spans)
        all_kept.append(b"".join(parts))
    span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    columns = [
        pa.array(all_spans, pa.list_(span_type)),
        pa.array(all_kept, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])
