"""Count word n-grams by their 64-bit hashes.

Text is tokenized on ASCII whitespace, with A-Z lowercased. The same boundary token marks the start
and end of a text, but is only counted at the end. Each chunk of texts pre-aggregates its n-grams
and emits one list per shard, so a frequent n-gram is shuffled only once per chunk.

An n-gram's *context* omits its last word, its *suffix* omits the first, and its *middle* omits
both. Key zero represents the empty n-gram.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from firsttry.llm.batches import (
    to_byte_buffer,
    chunk_slices,
    with_non_null_elements,
    find_sorted,
    flatten_lists,
    list_array,
    map_groups,
    map_text_chunks,
    run_starts,
    sort_hashes,
)
from firsttry.llm.shards import split_by_mask, group_by_shard, flatten_entries, paged
from firsttry.llm.words import GOLDEN_GAMMA, WordSpans, mix

_BOUNDARY_HASH = GOLDEN_GAMMA
_SIGN_BIT = np.int64(-1 << 63)
_SPECTRUM_COUNTS = 16
_CHUNK_BYTES = 1 << 21
_CPU_CACHE_BYTES = 1 << 18

# Small batches let Spark reuse its buffers. A text batch, including its last row, is about one chunk.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_CHUNK_BYTES * 31 // 32),
    "spark.sql.parquet.columnarReaderBatchSize": "64",
}


class Ngrams(NamedTuple):
    """The n-gram ending at each token, and whether it lies within a single text."""

    key: np.ndarray
    context: np.ndarray
    is_whole: np.ndarray


class NgramPartition(NamedTuple):
    """One of ``n_parts`` partitions of the n-grams of length ``n``, partitioned by middle."""

    n: int
    part: int
    n_parts: int


class Continuations(NamedTuple):
    """Distinct n-grams with their own counts and the counts of their suffixes and middles.

    A context at the end of a text is also included, with a ``suffix_count`` of zero.
    """

    context: np.ndarray
    count: np.ndarray
    suffix_count: np.ndarray
    middle_count: np.ndarray


class FrequentNgrams(NamedTuple):
    """Sorted hot keys (the few n-grams too frequent for a single task) and their counts."""

    keys: np.ndarray
    counts: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``keys`` that are frequent."""
        return pc.is_in(keys, pa.array(self.keys)).to_numpy(zero_copy_only=False)

    def totals(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each key's precomputed count if it is frequent, else the sum of its ``counts``."""
        keys, order = sort_hashes(keys)
        starts = run_starts(keys)
        totals = np.empty_like(counts)
        sums = np.add.reduceat(counts.take(order), starts)
        found, positions = find_sorted(keys.take(starts), self.keys)
        sums[positions] = self.counts[found]
        totals[order] = sums.repeat(np.diff(starts, append=len(keys)))
        return totals


class Tokens(NamedTuple):
    """Token hashes for a batch of texts, including boundary tokens, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    def grams(self, max_order: int) -> Iterator[Ngrams]:
        """Yield the n-grams for n from 1 to ``max_order``. Unigrams have context zero.

        Only the highest-order n-grams have negative keys, so they map to their own shards.
        """
        key = self.hashes.view(np.int64)
        context = np.zeros(len(self.hashes), np.int64)
        is_whole = np.ones(len(key), bool)
        is_whole[self.offsets[:-1]] = False
        for n in range(1, max_order + 1):
            if n > 1:
                context = np.roll(key, 1)
                key = key + _hash_keys(context)
            key = key | _SIGN_BIT if n == max_order else key & ~_SIGN_BIT
            if n > 2:
                is_whole = is_whole & np.roll(is_whole, 1)
            yield Ngrams(key, context, is_whole)


def tokenize(texts: pa.Array | pa.ChunkedArray) -> Iterator[Tokens]:
    """Tokenize ``texts`` in batches that fit in the CPU cache, without splitting any text."""
    for chunk in chunk_slices(texts, _CPU_CACHE_BYTES):
        words = _split_lowercase_words(texts[chunk])
        text_indices = np.arange(chunk.stop - chunk.start + 1)
        offsets = np.searchsorted(words.text, text_indices) + 2 * text_indices
        hashes = np.full(offsets[-1], _BOUNDARY_HASH)
        is_word = np.ones(offsets[-1], bool)
        is_word[offsets[:-1]] = is_word[offsets[1:] - 1] = False
        hashes[is_word] = words.hashes()
        yield Tokens(hashes, offsets)


def count_ngrams(
    texts: DataFrame, lengths: range, max_order: int, min_count: int, n_shards: int
) -> DataFrame:
    """Count n-grams of the given ``lengths``, up to ``max_order``, in a single pass.

    Returns a sharded table with ``n``, ``key`` and ``count`` for n-grams that occur at least
    ``min_count`` times. Summing the ``spectrum`` lists gives the count-of-counts histogram: how many
    n-grams occur 0, 1, 2, ... times, with the last bin covering all higher counts. Summing ``total``
    gives the total number of occurrences.
    """

    def count_chunk(chunk: pa.RecordBatch) -> list:
        keys = {n: [] for n in lengths}
        for tokens in tokenize(chunk["text"]):
            for n, ngrams in zip(
                lengths, islice(tokens.grams(max_order), lengths[0] - 1, None)
            ):
                keys[n].append(ngrams.key[ngrams.is_whole])
        parts = [_count_keys(np.concatenate(keys[n]), n, n_shards) for n in lengths]
        return [pa.concat_arrays(column) for column in zip(*parts)]

    def aggregate_shard(shard: pa.Table) -> list:
        keys, counts = _count_distinct(flatten_lists(shard["key"]))
        recurring_idx = np.searchsorted(keys, flatten_lists(shard["recurring"]))
        np.add.at(
            counts, recurring_idx, flatten_lists(shard["n_more"]).astype(np.int64)
        )
        keep = counts >= min_count
        pages = split_by_mask(
            counts[keep] == 1, partial(paged, shard), keys[keep], counts[keep]
        )
        spectrum = np.bincount(counts.clip(max=_SPECTRUM_COUNTS))
        padding = [None] * len(pages[0][1:])
        n = pa.repeat(shard["n"][0], len(pages[0]))
        return [n, *pages, [spectrum, *padding], [counts.sum(), *padding]]

    base_schema = "n int, shard long, key array<long>"
    chunk_schema = f"{base_schema}, recurring array<long>, n_more array<int>"
    partial_counts = map_text_chunks(
        texts.select("text"),
        count_chunk,
        with_non_null_elements(chunk_schema),
        _CHUNK_BYTES,
    )
    output_schema = (
        f"{base_schema}, count array<long>, spectrum array<long>, total long"
    )
    return map_groups(
        partial_counts,
        ["n", "shard"],
        aggregate_shard,
        with_non_null_elements(output_schema),
    )


def map_continuations(
    texts: DataFrame,
    partition: NgramPartition,
    frequent: FrequentNgrams,
    n_groups: int,
    func: Callable[[Continuations], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the distinct n-grams of ``partition``, in groups of bounded size.

    N-grams are grouped by middle, so each group can count suffixes and middles without a lookup.
    To avoid skew, n-grams with a frequent middle are grouped by suffix instead, or by their own key
    if the suffix is also frequent.
    """

    def extract_components(tokens: Tokens) -> tuple[np.ndarray, ...]:
        *_, lower_order = islice(tokens.grams(partition.n), partition.n - 1)
        has_context = (
            np.roll(lower_order.is_whole, 1)
            if partition.n > 2
            else lower_order.is_whole
        )
        in_partition = (
            lower_order.context.astype(np.uint8) % partition.n_parts == partition.part
        )
        selected = np.flatnonzero(has_context & in_partition)
        suffix = lower_order.key.take(selected) * lower_order.is_whole.take(selected)
        return (
            lower_order.key.take(selected - 1),
            suffix,
            lower_order.context.take(selected),
        )

    def partition_chunk(chunk: pa.RecordBatch) -> list:
        context, suffix, middle = map(
            np.concatenate, zip(*map(extract_components, tokenize(chunk["text"])))
        )
        keys = suffix + _hash_keys(context)
        shard_keys = np.where(
            frequent.has(middle), np.where(frequent.has(suffix), keys, suffix), middle
        )
        # Shift out the sign bit so that lower-order keys are distributed across all groups.
        shard_keys, order = sort_hashes(shard_keys << 1)
        starts = run_starts(keys.take(order))
        first = order.take(starts)
        counts = np.diff(starts, append=len(keys)).astype(np.int32)
        columns = shard_keys.take(starts), *(
            part.take(first) for part in (context, suffix, middle)
        )
        return split_by_mask(
            counts == 1,
            lambda hashes, *rest: group_by_shard(hashes, n_groups, *rest),
            *columns,
            counts,
        )

    def count_group(group: pa.Table) -> Sequence:
        context, suffix, middle, counts = flatten_entries(group, *key_columns, "count")
        keys, order = sort_hashes(suffix + _hash_keys(context))
        starts = run_starts(keys)
        first, counts = order.take(starts), np.add.reduceat(
            counts.take(order), starts, dtype="i8"
        )
        del keys, order, starts
        totals = (
            frequent.totals(part.take(first), counts) for part in (suffix, middle)
        )
        return func(Continuations(context.take(first), counts, *totals))

    key_columns = "context", "suffix", "middle"
    chunk_schema = ", ".join(
        ["shard long", *(f"{x} array<long>" for x in key_columns), "count array<int>"]
    )
    partial_counts = map_text_chunks(
        texts.select("text"),
        partition_chunk,
        with_non_null_elements(chunk_schema),
        _CHUNK_BYTES,
    )
    return map_groups(
        partial_counts, ["shard"], count_group, with_non_null_elements(schema)
    )


def _split_lowercase_words(texts: pa.Array | pa.ChunkedArray) -> WordSpans:
    """Lowercase and split texts in one scan. Space padding makes word starts and ends alternate."""
    space = pa.scalar(" ", texts.type)
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(space, space, pc.ascii_lower(texts))
    )
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    text_idx = np.arange(len(texts)).repeat(np.diff(np.searchsorted(starts, offsets)))
    return WordSpans(data, text_idx, starts, boundaries[1::2] - boundaries[::2])


def _count_keys(keys: np.ndarray, n: int, n_shards: int) -> list[pa.Array]:
    keys, counts = _count_distinct(keys)
    shards, key_lists = group_by_shard(keys, n_shards, keys)
    # Most n-grams occur once per chunk, so only shuffle counts for those that repeat.
    recurring_idx = np.flatnonzero(counts > 1)
    offsets = np.searchsorted(recurring_idx, key_lists.offsets)
    recurring_lists = (
        list_array(column, offsets)
        for column in (keys[recurring_idx], counts[recurring_idx] - 1)
    )
    return [pa.repeat(n, len(shards)), shards, key_lists, *recurring_lists]


def _count_distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    keys = np.sort(keys)
    starts = run_starts(keys)
    return keys.take(starts), np.diff(starts, append=len(keys))


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return mix(keys.view(np.uint64)).view(np.int64)
