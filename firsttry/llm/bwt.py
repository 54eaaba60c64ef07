"""Build Burrows-Wheeler transforms (BWTs) of string sets and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). As in Egidi and Manzini (2017), it also computes longest
common prefix (LCP) lengths and skips blocks that cannot change. Symbols are UTF-8 bytes plus one.
Zero terminates a string, and terminators never compare equal, so a match never spans strings.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from firsttry.llm.batches import lengths_to_offsets
from firsttry.llm.words import LOW_BYTE_MASKS, uint64_windows

END_MARKER = 0


class MergedSuffixes(NamedTuple):
    """Suffixes from multiple shards, sorted up to the merge depth.

    ``string`` is the source string's index across all shards, ``length`` is the suffix length,
    and ``common`` is the LCP length with the preceding suffix.
    """

    string: np.ndarray
    length: np.ndarray
    common: np.ndarray


def compute_bwt(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of the strings delimited by ``offsets``, using prefix doubling."""
    symbols = np.insert(data + 1, offsets[1:], END_MARKER)
    slots = np.arange(len(symbols))
    suffix_len = (
        np.repeat(np.flatnonzero(symbols == END_MARKER), np.diff(offsets) + 1) - slots
    )
    keys = (
        uint64_windows(symbols) & LOW_BYTE_MASKS[np.minimum(suffix_len, 8)]
    ).byteswap()
    suffix_array = np.empty_like(slots)
    rank = np.empty_like(slots)
    suffixes = slots
    prefix_len = 8
    while len(slots):
        order = np.argsort(keys, kind="stable")
        suffix_array[slots] = suffixes = suffixes[order]
        is_first = np.append(True, np.diff(keys[order]) != 0) | (
            suffix_len[suffixes] < prefix_len
        )
        rank[suffixes] = np.maximum.accumulate(slots * is_first)
        tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] << 32 | rank[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return symbols[suffix_array - 1]


def merge_bwts(shards: Sequence[np.ndarray], depth: int) -> MergedSuffixes:
    """Sort the suffixes of all shards by their first ``depth`` symbols, using only the BWTs.

    Each pass stably sorts the current interleave by preceding symbol, extending the sorted prefix
    by one. Adjacent suffixes first separated in pass ``n + 1`` have an LCP of ``n``. Only blocks
    split in the previous pass can cause further splits, so all other blocks are skipped.
    """
    symbols = np.concatenate(shards)
    lf, is_empty = _lf_mapping(shards)
    empty_rows = np.flatnonzero(is_empty)
    order = np.argsort(symbols, kind="stable")
    interleave = np.concatenate([empty_rows, lf[order[len(empty_rows) :]]])
    first_symbols = symbols[order]
    matches_prev = np.append(False, np.diff(first_symbols) == 0) & (
        first_symbols != END_MARKER
    )
    lcp = (matches_prev * depth).astype(np.min_scalar_type(depth))
    slots = np.arange(len(symbols))
    row_to_slot = np.empty(len(symbols), np.int32)
    row_to_slot[interleave] = slots
    for prefix_len in range(1, depth):
        rows = interleave[slots]
        preceding = symbols[rows]
        order = np.argsort(preceding, kind="stable")[
            np.count_nonzero(preceding == END_MARKER) :
        ]
        block_keys = (np.cumsum(lcp[slots] < prefix_len) << 8 | preceding)[order]
        rows = lf[rows[order]]
        slots = np.sort(row_to_slot[rows]).astype(np.intp)
        interleave[slots], row_to_slot[rows] = rows, slots
        was_block_start = lcp[slots] < prefix_len
        split_points = (
            np.flatnonzero((block_keys[1:] != block_keys[:-1]) & ~was_block_start[1:])
            + 1
        )
        lcp[slots[split_points]] = prefix_len
        block = np.cumsum(was_block_start)
        is_split = np.zeros(len(slots) + 1, bool)
        is_split[block[split_points]] = True
        slots = slots.compress(is_split[block])
    string_ids, lengths = _locate_suffixes(symbols, lf, empty_rows)
    return MergedSuffixes(string_ids[interleave], lengths[interleave], lcp)


def _lf_mapping(shards: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the LF mapping (row of the suffix one symbol longer) and a mask of empty suffixes."""
    offsets = lengths_to_offsets([len(shard) for shard in shards])
    lf = np.empty(offsets[-1], np.intp)
    is_empty = np.zeros(offsets[-1], bool)
    for start, shard in zip(offsets, shards):
        lf[start + np.argsort(shard, kind="stable")] = start + np.arange(len(shard))
        is_empty[start : start + np.count_nonzero(shard == END_MARKER)] = True
    return lf, is_empty


def _locate_suffixes(
    symbols: np.ndarray, lf: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each row's string id and suffix length by following LF from the empty-suffix ``rows``."""
    string_ids, lengths = np.empty((2, len(symbols)), np.int32)
    active_ids, steps = np.arange(len(rows)), 0
    while len(rows):
        string_ids[rows], lengths[rows] = active_ids, steps
        is_active = symbols[rows] != END_MARKER
        rows = lf[rows[is_active]]
        active_ids = active_ids[is_active]
        steps = steps + 1
    return string_ids, lengths
