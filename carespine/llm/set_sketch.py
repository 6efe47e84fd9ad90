"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive summary of a set, one byte per register.

Each element's hash seeds an increasing sequence of exponentially spaced points, which are assigned
to random registers. A register stores the truncated logarithm of its minimum point. Two sets match
in a register with probability at least their Jaccard similarity, independently of the other
registers, and the sketch of a union is the register-wise maximum.
"""

import math
from typing import NamedTuple

import numpy as np

from carespine.llm.arrays import GOLDEN_GAMMA, mix64, owners

# Consecutive register levels differ by a factor of BASE, and level 0 corresponds to LARGEST_POINT.
# The 256 levels cover cardinalities from one to several million.
BASE = 1.08
LARGEST_POINT = 16.0

_SETS_PER_BATCH = 64
_LIKELIHOOD_GRID = np.linspace(0, 1, 41)


class Banding(NamedTuple):
    """LSH banding: sets are candidates if all `rows` registers match in any of `bands` bands."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose a banding whose false negative rate at `threshold` is at most `miss_rate`."""
        rows = max(
            (count for count in range(1, 9) if threshold**count >= 0.2), default=1
        )
        if threshold == 1:
            return cls(1, rows)
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-(threshold**rows))), rows
        )

    @property
    def registers(self) -> int:
        return self.bands * self.rows


def sketch_sets(
    elements: np.ndarray, bounds: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute one row of registers per set of hashes. An empty set produces all zeros."""
    minima = np.empty((len(bounds) - 1, num_registers), np.float32)
    for start in range(0, len(minima), _SETS_PER_BATCH):
        offsets = bounds[start : start + _SETS_PER_BATCH + 1]
        batch = elements[offsets[0] : offsets[-1]]
        minima[start : start + _SETS_PER_BATCH] = _register_minima(
            batch, offsets - offsets[0], num_registers
        )
    with np.errstate(divide="ignore"):
        levels = np.log(LARGEST_POINT * num_registers / minima) / math.log(BASE)
    return np.clip(levels, 0, 255).astype(np.uint8)


def merge_sketches(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(one, other)


class JointEstimate:
    """Row-wise maximum likelihood estimate of Jaccard similarity for pairs of sketches.

    Uses the counts of greater, smaller and equal registers, given both sets' sizes.
    """

    def __init__(
        self,
        one: np.ndarray,
        other: np.ndarray,
        size: np.ndarray,
        other_size: np.ndarray,
    ):
        self.greater = np.count_nonzero(one > other, axis=1)[:, None]
        self.smaller = np.count_nonzero(one < other, axis=1)[:, None]
        self.equal = one.shape[1] - self.greater - self.smaller
        self.share = (size / (size + other_size))[:, None]
        self.ceiling = np.minimum(size, other_size) / np.maximum(size, other_size)
        log_likelihoods = self._log_likelihood(self.ceiling[:, None] * _LIKELIHOOD_GRID)
        self.similarity = (
            self.ceiling * _LIKELIHOOD_GRID[log_likelihoods.argmax(axis=1)]
        )
        self.peak = log_likelihoods.max(axis=1)

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Return False where set sizes or a likelihood-ratio test rule out reaching `threshold`."""
        at_threshold = self._log_likelihood(
            np.minimum(self.ceiling, threshold)[:, None]
        )[:, 0]
        plausible = at_threshold - self.peak >= math.log(miss_rate)
        return (self.ceiling >= threshold) & (
            plausible | (self.similarity >= threshold)
        )

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def exceedance_probability(size_fraction: np.ndarray) -> np.ndarray:
            exclusive = size_fraction - (1 - size_fraction) * similarity
            return np.maximum(
                -np.log1p(-exclusive * (1 - 1 / BASE)) / math.log(BASE), 1e-12
            )

        p_greater = exceedance_probability(self.share)
        p_smaller = exceedance_probability(1 - self.share)
        return (
            self.greater * np.log(p_greater)
            + self.smaller * np.log(p_smaller)
            + self.equal * np.log(np.maximum(1 - p_greater - p_smaller, 1e-12))
        )


def _register_minima(
    elements: np.ndarray, bounds: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute each register's minimum, sampling points until no element can lower any register."""
    minima = np.full((len(bounds) - 1, num_registers), np.inf, np.float32)
    set_ids = owners(bounds)
    last_points = np.zeros(len(elements), np.float32)
    num_drawn = 0
    while len(elements):
        steps = np.arange(
            num_drawn + 1, num_drawn + 2 + num_drawn // 3, dtype=np.uint64
        )
        random = mix64(elements + steps[:, None] * GOLDEN_GAMMA).view(np.uint32)
        points = -np.log((random[:, ::2].astype(np.float32) + 1) * np.float32(2.0**-32))
        points[0] += last_points
        if len(steps) > 1:
            np.cumsum(points, axis=0, out=points)
        indices = (
            random[:, 1::2].astype(np.int64) * num_registers >> 32
        ) + set_ids * num_registers
        np.minimum.at(minima.reshape(-1), indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_drawn += len(steps)
    return minima
