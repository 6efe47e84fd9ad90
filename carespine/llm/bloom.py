"""Blocked Bloom filters on hashed keys: all bits of a key are stored in one 64-bit cell."""

import numpy as np

from carespine.llm.arrays import mix64

BITS_PER_PROBE = 5


def required_cells(num_entries: int, bits_per_entry: int) -> int:
    """Return the number of cells needed to store `num_entries` at `bits_per_entry` bits each."""
    return num_entries * bits_per_entry // 64 + 1


def locate_keys(
    keys: np.ndarray, num_cells: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell index and bitmask in a filter with `num_cells` cells."""
    hashes = mix64(keys)
    cell_indices = ((hashes >> 32) * np.asarray(num_cells, np.uint64) >> 32).view(
        np.int64
    )
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes & 63)
        hashes >>= 6
    return cell_indices, masks


def insert(bloom_filter: np.ndarray, keys: np.ndarray) -> None:
    """Add keys to a filter in place."""
    np.bitwise_or.at(bloom_filter, *locate_keys(keys, len(bloom_filter)))


def contains(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible; false negatives are not."""
    cell_indices, masks = locate_keys(keys, len(bloom_filter))
    return bloom_filter[cell_indices] & masks == masks
