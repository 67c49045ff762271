"""SetSketch: a compact sketch that is both mergeable and locality-sensitive (Ertl, 2021).

Each register encodes the minimum of one exponential variate per element, quantized to a power of
``BASE``. The sketch of a union is the register-wise maximum, and the probability that two sketches
match in a register is at least the Jaccard similarity of their sets.
"""

import numpy as np

from tillhouse.llm.arrays import GOLDEN_GAMMA, mix64

NUM_REGISTERS = 256
BASE = 1.001
RATE = 20.0

_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
_POINTS_PER_PASS = 1 << 16


def sketch(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set from the sets' concatenated 64-bit elements.

    Each element generates exponentially spaced points for random registers, and stops once they are
    too large to lower any minimum. An element of a large set therefore needs about one point.
    """
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    last_points = np.zeros(len(elements))
    num_generated = 0
    while len(elements):
        count = min(max(_POINTS_PER_PASS // len(elements), 1), num_generated + 1)
        steps = (
            np.arange(num_generated + 1, num_generated + count + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        bits = mix64(steps[:, None] + elements)
        spacings = -np.log(((bits >> 12).view(np.int64) + 0.5) / (1 << 52))
        spacings[0] += last_points
        points = np.cumsum(spacings, axis=0)
        register_indices = set_ids * NUM_REGISTERS + (
            bits.view(np.int64) & (NUM_REGISTERS - 1)
        )
        np.minimum.at(
            minima.reshape(-1), register_indices.reshape(-1), points.reshape(-1)
        )
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        num_generated += count
    exponents = np.floor(1 - np.log(minima / (RATE * NUM_REGISTERS)) / np.log(BASE))
    return np.clip(exponents, 0, _MAX_REGISTER_VALUE).astype(np.uint16)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise into the sketches of their sets' unions."""
    return np.maximum(first, second)


class JointEstimate:
    """Jaccard similarity estimator for pairs of sketches of non-empty sets with known sizes."""

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ):
        self._above = np.count_nonzero(first > second, axis=-1)
        self._below = np.count_nonzero(first < second, axis=-1)
        self._equal = NUM_REGISTERS - self._above - self._below
        self._u = first_size / (first_size + second_size)
        self._v = second_size / (first_size + second_size)

    def most_likely(self) -> np.ndarray:
        """Return the maximum likelihood Jaccard estimate, using the closed form for a base near 1."""
        u, v = self._u, self._v
        left = u * u * (self._equal + self._below)
        right = v * v * (self._equal + self._above)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._above * self._below * (u * v) ** 2
        )
        return (left + right - root) / (2 * NUM_REGISTERS * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed counts of greater, smaller and equal registers."""
        p_above = _exceedance_probability(self._u - self._v * similarity)
        p_below = _exceedance_probability(self._v - self._u * similarity)
        outcomes = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def may_reach(self, threshold: float, min_likelihood_ratio: float) -> np.ndarray:
        """Return a mask of pairs that may reach ``threshold``, by set size and likelihood ratio."""
        mle = self.most_likely()
        log_ratio = self.log_likelihood(
            np.maximum(mle, threshold)
        ) - self.log_likelihood(mle)
        passes_size_filter = (
            np.minimum(self._u / self._v, self._v / self._u) >= threshold - 1e-9
        )
        return passes_size_filter & (log_ratio >= np.log(min_likelihood_ratio))


def _exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    return -np.log1p(-np.maximum(exclusive_fraction, 0) * (BASE - 1) / BASE) / np.log(
        BASE
    )
