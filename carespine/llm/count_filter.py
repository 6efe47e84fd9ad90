"""A log-frequency Bloom filter (Talbot and Osborne, 2007): counts stored as set membership.

Each count is quantised to a logarithmic level, and its key is inserted once for every level up to
that one. A lookup probes successive levels until the first miss. The quantised count is therefore
never underestimated, and the probability of an overestimate decays geometrically with its size.
"""

import numpy as np

from carespine.llm import bloom
from carespine.llm.arrays import GOLDEN_GAMMA

BITS_PER_ENTRY = 14
LEVEL_FACTOR = 1.5

# The minimum count for each level (from level 1) and the estimated count for each (from level 0).
_LEVEL_MIN_COUNTS = np.unique(np.ceil(LEVEL_FACTOR ** np.arange(108)))
_LEVEL_ESTIMATES = np.concatenate(
    [[0], (_LEVEL_MIN_COUNTS[:-1] + _LEVEL_MIN_COUNTS[1:] - 1) / 2]
)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the estimates a filter would report for `counts`, assuming no false positives."""
    return _LEVEL_ESTIMATES[_levels(counts)]


def encode_counts(counts: np.ndarray) -> np.ndarray:
    """Losslessly encode counts read from a filter as one byte each."""
    return np.searchsorted(_LEVEL_ESTIMATES, counts).astype(np.uint8)


def decode_counts(codes: np.ndarray) -> np.ndarray:
    """Decode the output of `encode_counts` back to counts."""
    return _LEVEL_ESTIMATES[codes]


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter shard from keys and their counts, and return its cells."""
    levels = _levels(counts)
    cells = np.zeros(bloom.required_cells(int(levels.sum()), BITS_PER_ENTRY), np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        active = levels >= level
        keys = keys[active] + GOLDEN_GAMMA
        levels = levels[active]
        bloom.insert(cells, keys)
    return cells


def read_counts(
    cells: np.ndarray,
    shard_bounds: np.ndarray,
    shard_indices: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    """Look up each key's estimated count in its shard. `cells` holds the concatenated shards."""
    shard_starts = shard_bounds[shard_indices]
    shard_sizes = np.diff(shard_bounds)[shard_indices]
    levels = np.zeros(len(keys), np.intp)
    active = np.arange(len(keys))
    for level in range(1, len(_LEVEL_ESTIMATES)):
        keys = keys + GOLDEN_GAMMA
        cell_indices, masks = bloom.locate_keys(keys, shard_sizes[active])
        hits = np.flatnonzero(
            cells[shard_starts[active] + cell_indices] & masks == masks
        )
        if not len(hits):
            break
        keys, active = keys[hits], active[hits]
        levels[active] = level
    return _LEVEL_ESTIMATES[levels]


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_MIN_COUNTS[:-1], counts, side="right")
