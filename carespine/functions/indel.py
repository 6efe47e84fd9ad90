"""Vectorized indel (insertion/deletion) distance, used on executors to score batches of names.

Spark has Levenshtein distance but no longest common subsequence (LCS), from which indel distance is
derived. The LCS uses the bit-parallel recurrence of Crochemore, Iliopoulos, Pinzon and Reid (2001):
one name (the pattern) is encoded as machine-word bitmasks while the other (the text) is scanned.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

WORD_BITS = 64

# Number of distance matrix cells per batch, sized so that their state fits in the CPU cache.
_STRIP_CELLS = 24_000

# Number of pairs scored per top-k position to set a row's pruning cutoff, and the candidate
# fraction above which scoring the full row is faster than scoring individual pairs.
_TRIALS_PER_PLACE = 12
_WHOLE_ROW_SHARE = 0.4

# Relax the cutoff by more than the float32 rounding error so that ties are never pruned.
_ROUNDING_TOLERANCE = 1e-6

# A character count signature has 128 bits: 32 character classes, each counted in unary up to 4.
# Each letter and the space has its own class; all other characters share the remaining five.
_TALLY_CLASSES, _TALLY_DEPTH = 32, 4

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def paired_distances(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Compute the element-wise distances between `left` and `right`."""
    return indexed_pair_distances(
        left, right, np.arange(len(left)), np.arange(len(left))
    )


def indexed_pair_distances(
    left: Sequence[str], right: Sequence[str], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the distance for each pair `left[rows[i]]`, `right[columns[i]]`."""
    patterns, texts = _Letters(left), _Letters(right)
    masks = patterns.masks_for(texts)
    order = np.argsort(-texts.lengths[columns])
    pattern_ids = rows[order]
    lcs_lengths = np.empty(len(order), np.int64)
    step_masks = (
        masks[chars, pattern_ids[: len(chars)]]
        for chars in texts.columns(columns[order])
    )
    lcs_lengths[order] = _lcs_lengths(step_masks, order.shape)
    for pair in np.flatnonzero(patterns.lengths[rows] > WORD_BITS):
        lcs_lengths[pair] = _long_pattern_lcs_lengths(
            left[rows[pair]], [right[columns[pair]]]
        )[0]
    return patterns.lengths[rows] + texts.lengths[columns] - 2 * lcs_lengths


def pruned_distance_matrix(
    left: np.ndarray, right: np.ndarray, top_k: int, min_score: int
) -> np.ndarray:
    """Compute a `distance_matrix` with -1 for pairs that were pruned without being scored.

    Pruned pairs cannot reach `min_score` or cannot rank in the `top_k` of their row. Character
    count signatures give an upper bound on each pair's score. The pairs with the highest bounds in
    each row are scored first, followed by those that could still tie or beat them.
    """
    left_lengths = np.fromiter(map(len, left), np.float32)[:, None]
    right_lengths = np.fromiter(map(len, right), np.float32)
    signature_words = zip(char_count_signatures(left).T, char_count_signatures(right).T)
    hamming = sum(np.bitwise_count(a[:, None] ^ b) for a, b in signature_words)
    min_loss = np.maximum(hamming, np.abs(left_lengths - right_lengths)) / (
        left_lengths + right_lengths
    )
    distances = np.full(min_loss.shape, -1, np.int32)

    cutoff = 1 - min_score / 100
    num_probes = top_k * _TRIALS_PER_PLACE
    if len(right) > num_probes:
        rows = np.repeat(np.arange(len(left)), num_probes)
        columns = np.argpartition(min_loss, num_probes)[:, :num_probes].ravel()
        distances[rows, columns] = indexed_pair_distances(left, right, rows, columns)
        losses = (
            distances[rows, columns] / (left_lengths[rows, 0] + right_lengths[columns])
        ).reshape(-1, num_probes)
        cutoff = np.minimum(cutoff, np.sort(losses)[:, top_k - 1, None])

    is_candidate = min_loss <= np.float32(cutoff + _ROUNDING_TOLERANCE)
    is_dense_row = np.count_nonzero(is_candidate, axis=1) > _WHOLE_ROW_SHARE * len(
        right
    )
    if is_dense_row.any():
        distances[is_dense_row] = distance_matrix(left[is_dense_row], right)
    rows, columns = np.nonzero(is_candidate & (distances < 0))
    if len(rows):
        distances[rows, columns] = indexed_pair_distances(left, right, rows, columns)
    return distances


def distance_matrix(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Compute distances for a bounded tile, with left names as rows and right names as columns."""
    texts, patterns = _Letters(left), _Letters(right)
    masks = patterns.masks_for(texts)
    lcs_lengths = np.empty((len(left), len(right)), np.int32)
    for rows in np.array_split(
        texts.longest_first, 1 + lcs_lengths.size // _STRIP_CELLS
    ):
        step_masks = (masks[chars] for chars in texts.columns(rows))
        lcs_lengths[rows] = _lcs_lengths(step_masks, (len(rows), len(right)))
    for column in np.flatnonzero(patterns.lengths > WORD_BITS):
        lcs_lengths[:, column] = _long_pattern_lcs_lengths(right[column], left)
    return texts.lengths[:, None] + patterns.lengths - 2 * lcs_lengths


def char_count_signatures(names: Sequence[str]) -> np.ndarray:
    """Encode each name's character counts in unary, as a row of two 64-bit words.

    One insertion or deletion flips at most one bit, so the Hamming distance between two signatures
    is a lower bound on the indel distance between their names.
    """
    encoded = _Letters(names)
    code_points = encoded.points
    has_own_class = (code_points == ord(" ")) | (
        (code_points >= ord("A")) & (code_points <= ord("Z"))
    )
    bins = encoded.owners * _TALLY_CLASSES + np.where(
        has_own_class, code_points & 31, 27 + code_points % 5
    )
    counts = np.bincount(bins, minlength=len(names) * _TALLY_CLASSES)
    return (
        np.packbits(counts[:, None] > np.arange(_TALLY_DEPTH))
        .view(np.uint64)
        .reshape(-1, 2)
    )


class _Letters:
    """A batch of names stored as a flat code point array and dictionary-encoded in `numbers`."""

    def __init__(self, names: Sequence[str]):
        self.lengths = np.fromiter(map(len, names), np.int32, len(names))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.longest_first = np.argsort(-self.lengths)
        self.owners = np.repeat(np.arange(len(names)), self.lengths)
        self.points = np.frombuffer("".join(names).encode("utf-32-le"), "<u4")
        is_present = np.bincount(self.points) > 0
        self.alphabet = np.append(np.cumsum(is_present) * is_present, 0)
        self.numbers = self.alphabet[self.points]

    def masks_for(self, texts: "_Letters") -> np.ndarray:
        """Build a bitmask of match positions per character of the texts' alphabet and per name."""
        masks = np.zeros((texts.alphabet.max() + 1, len(self.lengths)), np.uint64)
        chars = texts.alphabet.take(self.points, mode="clip")
        positions = (np.arange(len(self.points)) - self.starts[self.owners]) % WORD_BITS
        bits = np.uint64(1) << positions.astype(np.uint64)
        np.add.at(masks.ravel(), chars * len(self.lengths) + self.owners, bits)
        return masks

    def columns(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the encoded characters at each position. `rows` must list names longest first."""
        starts = self.starts[rows]
        active_counts = len(rows) - np.cumsum(np.bincount(self.lengths[rows]))
        for position, count in enumerate(active_counts):
            yield self.numbers[starts[:count] + position]


def _lcs_lengths(
    step_masks: Iterator[np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Run the LCS recurrence. Each step holds the masks for every active text's next character."""
    state = np.full(shape, np.iinfo(np.uint64).max, np.uint64)
    for matches in step_masks:
        row = state[: len(matches)]
        matches &= row
        mismatches = row - matches
        row += matches
        row |= mismatches
    return np.bitwise_count(~state)


def _long_pattern_lcs_lengths(pattern: str, texts: Sequence[str]) -> list[int]:
    """Run the LCS recurrence on Python integers, for rare patterns longer than a machine word."""
    masks: defaultdict[str, int] = defaultdict(int)
    for position, char in enumerate(pattern):
        masks[char] |= 1 << position
    lengths = []
    for text in texts:
        row = -1
        for char in text:
            matches = row & masks[char]
            row = (row + matches) | (row - matches)
        lengths.append((~row).bit_count())
    return lengths
