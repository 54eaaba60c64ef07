"""BagMinHash signatures (Ertl 2018): per-slot collision probability is the weighted Jaccard index.

Weights are discretised into levels 1, 2, 3 and so on. Every term has a unit-rate Poisson process
on each level up to its weight. Each point is assigned to a random slot, and each slot keeps its
minimum arrival time. All randomness is seeded by the term's hash, so bags generate identical
points for the levels they share.

Levels are grouped into the ranges 1, 2-3, 4-7 and so on rather than visited individually. Each
range has one combined process, which is bisected only when it has a point before the time horizon.
The cost per term is therefore logarithmic in its weight.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from firsttry.llm.batches import range_indices
from firsttry.llm.words import GOLDEN_GAMMA, TermBags, mix


class _PoissonProcesses(NamedTuple):
    """Current state of Poisson processes, each covering ``width`` levels starting at ``level``."""

    text: np.ndarray
    weight: np.ndarray
    level: np.ndarray
    width: np.ndarray
    seed: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(column[indices] for column in self))


def compute_signatures(bags: TermBags, n_texts: int, n_slots: int) -> np.ndarray:
    """Return ``n_slots`` minimum arrival times per text; empty bags get infinity."""
    total_weight = np.bincount(bags.text, bags.count, n_texts)
    signatures = np.full((n_texts, n_slots), np.inf)
    # Skip points beyond the horizon. If a slot stays empty, extend the horizon and retry that text.
    horizon = n_slots * (np.log(n_slots) + 2.5) / np.maximum(total_weight, 1)
    is_pending = total_weight > 0
    while is_pending.any():
        roots = _init_root_processes(
            TermBags(*(column[is_pending[bags.text]] for column in bags))
        )
        leaves = _concatenate(list(_iter_leaf_processes(roots, horizon)))
        for text_idx, draw, time in _generate_points(leaves, horizon):
            slot = ((draw & 0xFFFFFFFF) * np.uint64(n_slots) >> 32).astype(np.int64)
            np.minimum.at(signatures.ravel(), text_idx * n_slots + slot, time)
        is_pending &= np.isinf(signatures).any(axis=1)
        horizon *= 1.5
    return signatures


def _init_root_processes(bags: TermBags) -> _PoissonProcesses:
    n_ranges = np.frexp(bags.count)[1]
    text_idx, term, weight = (np.repeat(column, n_ranges) for column in bags)
    level = 1 << range_indices(0, n_ranges)
    seed = mix(term) + level.astype(np.uint64)
    return _PoissonProcesses(
        text_idx, weight, level, level, seed, np.zeros(len(text_idx))
    )


def _iter_leaf_processes(
    pending: _PoissonProcesses, horizon: np.ndarray
) -> Iterator[_PoissonProcesses]:
    """Bisect processes into single levels within the weight that have a point before the horizon."""
    while len(pending.text):
        seed = mix(pending.seed + GOLDEN_GAMMA)
        active = pending._replace(
            seed=seed, time=pending.time + _to_exponential(seed) / pending.width
        )
        active = active.where(active.time < horizon[active.text])
        siblings = []
        while True:
            yield active.where(active.width == 1)
            active, sibling = _split_processes(active.where(active.width > 1))
            siblings.append(sibling)
            if not len(active.text):
                break
        pending = _concatenate(siblings)


def _split_processes(parent: _PoissonProcesses) -> list[_PoissonProcesses]:
    """Split into the child that inherits the current point and its sibling, which has none yet."""
    width = parent.width // 2
    draw = mix(parent.seed + GOLDEN_GAMMA)
    in_upper = (draw >> 63).astype(np.int64)
    children = (
        parent._replace(level=parent.level + upper * width, width=width, seed=seed)
        for upper, seed in ((in_upper, draw), (1 - in_upper, ~draw))
    )
    return [child.where(child.level <= child.weight) for child in children]


def _generate_points(
    leaves: _PoissonProcesses, horizon: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (text index, random bits, time) of points before the horizon, in doubling batches."""
    text_idx = leaves.text
    seed = leaves.seed
    time = leaves.time
    n_drawn = 1
    yield text_idx, seed, time
    while len(text_idx):
        draws = mix(
            np.arange(n_drawn, 2 * n_drawn, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
            + seed
        )
        times = time + np.cumsum(_to_exponential(draws), axis=0)
        mask = times < horizon[text_idx]
        yield np.broadcast_to(text_idx, mask.shape)[mask], draws[mask], times[mask]
        text_idx = text_idx[mask[-1]]
        seed = seed[mask[-1]]
        time = times[-1, mask[-1]]
        n_drawn = 2 * n_drawn


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert the upper 32 bits of each draw to a unit-rate exponential inter-arrival time."""
    return -np.log(((draws >> 32).view(np.int64) + 0.5) * 2.0**-32)


def _concatenate(parts: list[_PoissonProcesses]) -> _PoissonProcesses:
    return _PoissonProcesses(*map(np.concatenate, zip(*parts)))
