"""Deterministic random numbers derived from ids, reproducible across tasks and retries."""

import itertools
from functools import cache

import numpy as np

from firsttry.functions.sampling import poisson_cdf
from firsttry.models.records import take_unchecked

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# This many leading hash bits determine nearly every bootstrap count. The remaining cases are
# marked with a sentinel in the lookup table.
_LEADING_BITS = 16
_UNRESOLVED_COUNT = 255


def hash_ids(ids: np.ndarray, stream: np.ndarray | int = 0) -> np.ndarray:
    """Return a 64-bit hash of each id. Different streams give independent results."""
    bits = _to_uint64(ids) + (_to_uint64(stream) + 1) * _INCREMENT
    shifted = np.empty_like(bits)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        bits ^= np.right_shift(bits, shift, out=shifted)
        bits *= multiplier
    bits ^= np.right_shift(bits, 31, out=shifted)
    return bits


def uniform(ids: np.ndarray, stream: np.ndarray | int) -> np.ndarray:
    """Return a uniform random number in [0, 1) for each id."""
    return _fraction(hash_ids(ids, stream))


def bootstrap_counts(
    row_ids: np.ndarray, sample_id: np.ndarray | int, fraction: float
) -> np.ndarray:
    """Return each row's count in a bootstrap sample with the expected sampling ``fraction``.

    Independent Poisson counts approximate sampling with replacement, so each task can compute the
    counts for its own rows.
    """
    bits = hash_ids(row_ids, sample_id)
    counts = take_unchecked(
        _poisson_lookup_table(fraction), (bits >> 64 - _LEADING_BITS).view(np.int64)
    )
    if len(unresolved := np.flatnonzero(counts == _UNRESOLVED_COUNT)):
        probabilities = _fraction(bits.take(unresolved))
        counts.put(
            unresolved, np.searchsorted(poisson_cdf(fraction), probabilities, "right")
        )
    return counts


def balanced_counts(
    row_ids: np.ndarray, bag_ids: np.ndarray, n_bags: int, seed: int
) -> np.ndarray:
    """Return balanced bootstrap counts for bags numbered from 0 to ``n_bags - 1``.

    Each bag is an ordinary full-size bootstrap sample, as in :func:`bootstrap_counts`, but a row's
    counts across bags cover the distribution evenly. This removes most of the variance from a mean
    over the bags (Davison et al., 1986).
    """
    prime = next(
        n for n in itertools.count(n_bags + 1) if all(n % d for d in range(2, n))
    )
    stride = 1 + np.floor(uniform(row_ids, 2 * seed) * (prime - 1))
    return _poisson_quantile(
        (uniform(row_ids, 2 * seed + 1) + bag_ids * stride / prime) % 1, 1.0
    )


def _fraction(bits: np.ndarray) -> np.ndarray:
    return (bits >> 11).view(np.int64) * 2.0**-53


@cache
def _poisson_lookup_table(mean: float) -> np.ndarray:
    """Map leading bits to a count, or to ``_UNRESOLVED_COUNT`` if it depends on the other bits."""
    counts = _poisson_quantile(np.linspace(0, 1, 2**_LEADING_BITS + 1), mean)
    return np.where(counts[:-1] == counts[1:], counts[:-1], _UNRESOLVED_COUNT)


def _poisson_quantile(probabilities: np.ndarray, mean: float) -> np.ndarray:
    counts = np.zeros(probabilities.shape, np.uint8)
    for threshold in poisson_cdf(mean):
        meets_threshold = probabilities >= threshold
        if not meets_threshold.any():
            break
        counts += meets_threshold
    return counts


def _to_uint64(numbers: np.ndarray | int) -> np.ndarray:
    numbers = np.atleast_1d(numbers)
    return (
        numbers.view(np.uint64)
        if numbers.dtype == np.int64
        else numbers.astype(np.uint64)
    )
