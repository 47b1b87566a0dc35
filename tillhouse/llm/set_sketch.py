"""SetSketch (Ertl, 2021): a compact sketch that is mergeable like HyperLogLog and estimates similarity like MinHash."""

import numpy as np

from tillhouse.llm.texts import GOLDEN_GAMMA, mix64

# Each element draws one exponentially distributed value with this rate per register. A register stores the minimum,
# quantised on a logarithmic scale with base ``BASE`` and clipped to 16 bits. A value of 0 represents the empty set.
RATE = 20.0
BASE = 1.001
MAX_REGISTER_VALUE = (1 << 16) - 1

_GRID = np.linspace(0, 1, 101)


def compute_sketches(
    elements: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Return one row of registers per set, given the sets' concatenated 64-bit hashed ``elements`` and their sizes."""
    non_empty = np.flatnonzero(sizes)
    set_starts = (np.cumsum(sizes) - sizes)[non_empty]
    low = elements.astype(np.uint32) | 1
    high = (elements >> 32).astype(np.uint32)
    draws = np.empty_like(low)
    minima = np.empty((num_registers, len(non_empty)), np.uint32)
    multipliers = mix64(
        np.arange(1, num_registers + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ).astype(np.uint32)
    for multiplier, register_minima in zip(multipliers, minima):
        np.multiply(low, multiplier, out=draws)
        draws += high
        np.minimum.reduceat(draws, set_starts, out=register_minima)
    # The uniform-to-exponential transform is monotonically increasing, so only the minima need to be transformed.
    exponential = -np.log1p(-(minima.T + 0.5) / 2**32) / RATE
    sketches = np.zeros((len(sizes), num_registers), np.uint16)
    sketches[non_empty] = np.clip(
        np.floor(1 - np.log(exponential) / np.log(BASE)), 0, MAX_REGISTER_VALUE
    )
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class SketchComparison:
    """Row-wise comparison of sketches of non-empty sets with known cardinalities.

    The counts of greater, smaller and equal registers follow a multinomial distribution given the two cardinalities and
    the Jaccard similarity. Using all three counts is more accurate than MinHash's fraction of equal registers.
    """

    def __init__(
        self,
        left: np.ndarray,
        left_sizes: np.ndarray,
        right: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._counts = [
            mask.sum(axis=1)[:, None]
            for mask in (left > right, left < right, left == right)
        ]
        self._share = (left_sizes / (left_sizes + right_sizes))[:, None]
        self._most = (
            np.minimum(left_sizes, right_sizes) / np.maximum(left_sizes, right_sizes)
        )[:, None]

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood estimate of the Jaccard similarity."""
        return (
            self._most[:, 0]
            * _GRID[self._log_likelihood(self._most * _GRID).argmax(axis=1)]
        )

    def may_reach(self, threshold: float, num_stddevs: float = 5.5) -> np.ndarray:
        """Return False where a likelihood-ratio test puts the similarity at least ``num_stddevs`` below ``threshold``."""
        estimate = self.similarity()[:, None]
        log_ratio = self._log_likelihood(estimate) - self._log_likelihood(
            np.minimum(self._most, threshold)
        )
        return ((estimate >= threshold) | (2 * log_ratio < num_stddevs**2))[:, 0]

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        left_only = self._share - (1 - self._share) * similarity
        right_only = 1 - self._share - self._share * similarity
        p_greater, p_smaller = (
            -np.log1p(-fraction * (BASE - 1) / BASE) / np.log(BASE)
            for fraction in (left_only, right_only)
        )
        probabilities = (p_greater, p_smaller, 1 - p_greater - p_smaller)
        return sum(
            count * np.log(np.maximum(probability, 1e-12))
            for count, probability in zip(self._counts, probabilities)
        )
