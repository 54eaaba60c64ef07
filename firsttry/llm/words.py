"""Vectorized tokenization and 64-bit hashing of words and word shingles over chunks of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firsttry.llm.batches import (
    CHUNK_ROW_BITS,
    to_byte_buffer,
    lengths_to_offsets,
    range_indices,
    run_starts,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_TERM_BITS = 64 - CHUNK_ROW_BITS


class WordSpans(NamedTuple):
    """Byte ranges of the words in ``data``, in order, each with the index of its source text."""

    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = uint64_windows(self.data)
        result = mix(windows[self.start] & LOW_BYTE_MASKS[np.minimum(self.length, 8)])
        long_words = np.flatnonzero(self.length > 8)
        n_tail_blocks = (self.length[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * range_indices(1, n_tail_blocks)
        tail = (
            windows[self.start[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(self.length[word_idx] - offsets, 8)]
        )
        tail = mix(tail + offsets.astype(np.uint64) * GOLDEN_GAMMA)
        result[long_words] += np.add.reduceat(
            tail, lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return result + self.length.astype(np.uint64) * GOLDEN_GAMMA


class TermBags(NamedTuple):
    """The distinct terms of each text with their counts, sorted by text and term."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of ``data``, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def find_words(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> WordSpans:
    """Find contiguous runs of bytes where ``is_word_byte`` is true, split at text boundaries."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    text_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    return WordSpans(data, text_indices, starts, ends - starts + 1)


def split_words(texts: pa.Array | pa.ChunkedArray) -> WordSpans:
    """Tokenize texts on ASCII whitespace."""
    data, offsets = to_byte_buffer(texts)
    return find_words(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def count_terms(text_indices: np.ndarray, hashes: np.ndarray) -> TermBags:
    """Count term frequencies per text in one chunk. A term is the top 52 bits of its hash."""
    keys = np.sort(
        text_indices.astype(np.uint64) << _TERM_BITS | hashes >> CHUNK_ROW_BITS
    )
    starts = run_starts(keys)
    distinct_keys = keys[starts]
    return TermBags(
        (distinct_keys >> _TERM_BITS).astype(np.int64),
        distinct_keys & np.uint64((1 << _TERM_BITS) - 1),
        np.diff(starts, append=len(keys)),
    )


def shingle_bags(texts: pa.Array, shingle_size: int) -> TermBags:
    """Count the shingles of ``shingle_size`` lowercased words in each text of one chunk.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(pc.utf8_lower(texts))
    n_words = np.bincount(words.text, minlength=len(texts))
    # Zero-pad between texts so that a short text's shingle does not overlap the next text.
    offsets = lengths_to_offsets(n_words + shingle_size)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[range_indices(offsets[:-1], n_words)] = words.hashes()
    shingles = np.zeros(offsets[-1], np.uint64)
    for position in range(shingle_size):
        shingles *= GOLDEN_GAMMA
        shingles += padded[position : position + len(shingles)]
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    return count_terms(
        text_indices, mix(shingles[range_indices(offsets[:-1], n_shingles)])
    )
