"""Vectorized SetSketch construction and maximum-likelihood estimation of Jaccard similarity.

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each register holds the minimum
exponential variate that any element drew for it, quantized to 16 bits on a negative log scale. The sketch of a union
is the element-wise maximum of the sketches, and the probability that two sets match in a register approximates their
Jaccard similarity.
"""

import numpy as np

NUM_REGISTERS = 128
BASE = 1.001
RATE = 20.0

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sketch(hashes: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Return one row of registers per set, given the concatenated 64-bit element hashes and the size of each set.

    Each element draws one value from each of `NUM_REGISTERS` equiprobable intervals of the exponential distribution,
    in ascending order, and assigns them to its own permutation of the registers. Processing of a set can therefore
    stop early once all of its registers are filled.
    """
    quantiles = np.ones((len(set_sizes), NUM_REGISTERS))
    set_indices = np.repeat(np.arange(len(set_sizes)), set_sizes)
    for step in range(NUM_REGISTERS):
        register = ((hashes + step * (hashes >> 32 | 1)) % NUM_REGISTERS).astype(
            np.int64
        )
        uniform = (
            mix64(hashes + np.uint64((step + 1) * _GOLDEN_GAMMA % 2**64)) >> 11
        ) * 2.0**-53
        np.minimum.at(
            quantiles.ravel(),
            set_indices * NUM_REGISTERS + register,
            (step + uniform) / NUM_REGISTERS,
        )
        is_active = (quantiles.max(axis=1) == 1)[set_indices]
        hashes = hashes[is_active]
        set_indices = set_indices[is_active]
        if not len(hashes):
            break
    with np.errstate(divide="ignore"):
        min_values = -np.log1p(-quantiles) / RATE
        return np.clip(
            np.floor(1 - np.log(min_values) / np.log(BASE)), 0, 0xFFFF
        ).astype("<u2")


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the sketches of the pairwise set unions."""
    return np.maximum(a, b)


def band_size(similarity: float, max_miss_rate: float = 1e-4) -> int:
    """Return the largest LSH band size whose false negative rate at `similarity` is within `max_miss_rate`, else 1."""
    sizes = range(1, NUM_REGISTERS + 1)
    return max(
        (
            size
            for size in sizes
            if (1 - similarity**size) ** (NUM_REGISTERS // size) <= max_miss_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, registers_per_band: int) -> np.ndarray:
    num_bands = NUM_REGISTERS // registers_per_band
    keys = np.tile(
        mix64(np.arange(1, num_bands + 1, dtype=np.uint64)), (len(registers), 1)
    )
    for offset in range(registers_per_band):
        keys = mix64(
            keys
            + registers[:, offset : num_bands * registers_per_band : registers_per_band]
        )
    return keys.view(np.int64)


class SketchComparison:
    """Estimates Jaccard similarity from pairs of sketches and the sizes of their sets."""

    def __init__(
        self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ):
        self._above = (a > b).sum(axis=1)
        self._below = (a < b).sum(axis=1)
        self._equal = (a == b).sum(axis=1)
        self._u = size_a / (size_a + size_b)
        self._v = size_b / (size_a + size_b)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        only_a = self._u - self._v * similarity
        only_b = self._v - self._u * similarity
        p_above, p_below = (
            -np.log1p(-fraction * (BASE - 1) / BASE) / np.log(BASE)
            for fraction in (only_a, only_b)
        )
        outcomes = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-12))
            for count, probability in outcomes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity estimate, using the closed form for a base close to 1."""
        u, v = self._u, self._v
        left = u**2 * (self._equal + self._below)
        right = v**2 * (self._equal + self._above)
        sqrt_discriminant = np.sqrt(
            (left - right) ** 2 + 4 * self._above * self._below * (u * v) ** 2
        )
        return (left + right - sqrt_discriminant) / (2 * NUM_REGISTERS * u * v)

    def may_reach(self, threshold: float, log_odds: float = 12.0) -> np.ndarray:
        """Return whether each pair could plausibly meet the similarity threshold.

        A pair is rejected only if its estimate is below the threshold and the log-likelihood ratio exceeds
        `log_odds`. The default gives a false negative rate of about one in a million.
        """
        mle = self.estimate()
        return (mle >= threshold) | (
            self.log_likelihood(mle) - self.log_likelihood(threshold) <= log_odds
        )
