"""Split texts into segments so that identical byte windows fall in segments with the same anchor.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash, taking the
leftmost on a tie. A segment is a run of consecutive windows that share the same anchor occurrence.
Each of them contains the anchor at a different offset, so the windows in a segment are distinct.
"""

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from firsttry.llm.words import GOLDEN_GAMMA, uint64_windows


class Segments(NamedTuple):
    """Per-segment text index, offset in that text, window count, anchor hash and content hash."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Segments:
    """Assign every window of the texts delimited by ``offsets`` to exactly one segment."""
    if len(data) < window:
        return Segments(*np.zeros((5, 0), np.int64))
    hashes = _substring_hashes(data, anchor_bytes)
    hash_with_pos = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    anchor_pos = _sliding_minimum(hash_with_pos, window - anchor_bytes + 1).astype(
        np.uint32
    )

    text_starts = offsets[:-1]
    window_stops = offsets[1:] - window + 1
    is_boundary = np.ones(len(anchor_pos) + 1, bool)
    is_boundary[1:-1] = anchor_pos[1:] != anchor_pos[:-1]
    is_boundary[text_starts[window_stops > text_starts]] = is_boundary[
        window_stops[window_stops > text_starts]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    within_text = boundaries[:-1] < window_stops[text_idx]
    text_idx = text_idx[within_text]
    starts = boundaries[:-1][within_text]
    n_windows = np.diff(boundaries)[within_text]

    raw_bytes = data.tobytes()
    ends = starts + n_windows + window - 1
    digests = [
        xxh3_64_intdigest(raw_bytes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return Segments(
        text_idx,
        starts - text_starts[text_idx],
        n_windows,
        hashes[anchor_pos[starts]].view(np.int64),
        np.array(digests, np.uint64).view(np.int64),
    )


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    blocks = uint64_windows(data) & np.uint64((1 << 8 * min(width, 8)) - 1)
    blocks *= GOLDEN_GAMMA
    blocks ^= blocks >> 29
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in [*range(0, width - 8, 8), max(width - 8, 0)]:
        hashes += blocks[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
