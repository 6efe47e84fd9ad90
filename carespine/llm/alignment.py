"""Longest common subsequence (LCS) of lines, using Hirschberg's algorithm on bit-parallel rows."""

from collections.abc import Hashable, Iterator, Sequence

import numpy as np


def lcs_indices(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[int]:
    """Return the ascending indices in `left` of a longest common subsequence with `right`."""
    codes = {item: code for code, item in enumerate(set(left).intersection(right))}
    indices = [i for i, item in enumerate(left) if item in codes]
    left_codes = [codes[left[i]] for i in indices]
    right_codes = [codes[x] for x in right if x in codes]
    return [indices[i] for i in _align(left_codes, right_codes, 0)]


def _align(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    if left == right or (len(left) == 1 and left[0] in right):
        yield from range(offset, offset + len(left))
    elif len(left) > 1 and right:
        mid = len(left) // 2
        forward = _prefix_lcs_lengths(left[:mid], right)
        backward = _prefix_lcs_lengths(left[mid:][::-1], right[::-1])
        split_index = int((forward + backward[::-1]).argmax())
        yield from _align(left[:mid], right[:split_index], offset)
        yield from _align(left[mid:], right[split_index:], offset + mid)


def _prefix_lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Compute the LCS length between `left` and each prefix of `right`."""
    masks = dict.fromkeys(left, 0)
    for position, item in enumerate(right):
        if item in masks:
            masks[item] |= 1 << position
    row = full_mask = (1 << len(right)) - 1
    for item in left:
        matches = row & masks[item]
        row = ((row + matches) | (row - matches)) & full_mask
    deltas = ((row ^ full_mask) << 1).to_bytes(len(right) // 8 + 1, "little")
    bits = np.unpackbits(
        np.frombuffer(deltas, np.uint8), count=len(right) + 1, bitorder="little"
    )
    return np.cumsum(bits, dtype=np.int64)
