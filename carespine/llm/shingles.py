"""Near-duplicate detection within a task: filter by sketch, then verify on full shingle sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from carespine.llm.arrays import (
    lengths_to_bounds,
    factorize,
    list_array,
    mix64,
    concat_ranges,
    run_bounds,
    struct_array,
    segment_sums,
    window_hashes,
)
from carespine.llm.set_sketch import Banding, JointEstimate, sketch_sets
from carespine.llm.texts import WHITESPACE_RULE, Words, split_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least
    `percent`. A shingle is `shingle_words` consecutive words, split on ASCII whitespace with A-Z
    lowercased. A shorter text forms a single shingle. LSH banding and the similarity estimate each
    have a false negative rate of at most `miss_rate` at the threshold, and far lower for more
    similar pairs. No pair is accepted on its sketches alone.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"not a usable likeness: {self}")

    @property
    def banding(self) -> Banding:
        return Banding.for_threshold(self.percent / 100, self.miss_rate)

    def shingle_sets(self, texts: pa.Array) -> Words:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(texts, WHITESPACE_RULE)
        shingles = mix64(window_hashes(words.hashes, self.shingle_words))
        sets = []
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count >= self.shingle_words:
                hashes = np.sort(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                sets.append(hashes[run_bounds(hashes)[:-1]])
            else:
                sets.append(
                    mix64(
                        window_hashes(
                            words.hashes[start : start + count], max(count, 1)
                        )
                    )
                )
        return Words(
            np.concatenate(sets), lengths_to_bounds([len(hashes) for hashes in sets])
        )

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return the shingle sets as an Arrow list array."""
        sets = self.shingle_sets(texts)
        return list_array(sets.hashes.view(np.int64), sets.bounds)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's sketch as a struct of `n_shingles` and `registers`."""
        sets = self.shingle_sets(texts)
        rows = sketch_sets(sets.hashes, sets.bounds, self.banding.registers)
        registers = pa.array([row.tobytes() for row in rows], pa.binary())
        return struct_array(n_shingles=sets.counts, registers=registers)

    def are_alike(
        self,
        texts: pa.Array,
        other_texts: pa.Array,
        sketches: pa.Array,
        other_sketches: pa.Array,
    ) -> pa.BooleanArray:
        """Check row by row whether `texts` and `other_texts` are near-duplicates."""
        (left, left_sizes), (right, right_sizes) = self._unpack(sketches), self._unpack(
            other_sketches
        )
        is_match = self._plausible(left, right, left_sizes, right_sizes)
        if is_match.any():
            sets = self.shingle_sets(texts.filter(is_match))
            other_sets = self.shingle_sets(other_texts.filter(is_match))
            overlaps = [
                len(np.intersect1d(sets.of(i), other_sets.of(i), assume_unique=True))
                for i in range(len(sets.counts))
            ]
            is_match[is_match] = self._reaches(
                np.array(overlaps), sets.counts + other_sets.counts
            )
        return pa.array(is_match)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Find near-duplicate edges between different groups within one tile of an LSH bucket.

        Each `leading` row is compared with the rows of the other block, or with all later rows in
        a diagonal tile. A pair is skipped if it is already connected, or if it also collides in an
        earlier band, whose bucket handles it. The output has fewer edges than the input has rows.
        """
        registers, sizes = self._unpack(tile["sketch"].combine_chunks())
        prior_bands = self._band_values(registers)[:, : tile["band"][0].as_py()]
        groups = tile["group"].to_numpy().copy()
        leading = tile["leading"].to_numpy()
        is_diagonal = tile["block"][0] == tile["other_block"][0]
        pending = leading.copy() if is_diagonal else ~leading
        overlaps, edges = None, []
        for row in np.flatnonzero(leading):
            pending[row] = False
            candidates = np.flatnonzero(pending & (groups != groups[row]))
            candidates = candidates[
                ~(prior_bands[candidates] == prior_bands[row]).any(axis=1)
            ]
            if len(candidates):
                left = registers[row : row + 1]
                right = registers[candidates]
                candidates = candidates[
                    self._plausible(left, right, sizes[row], sizes[candidates])
                ]
            if not len(candidates):
                continue
            overlaps = overlaps or _OverlapCounter(
                self.shingle_sets(tile["text"].combine_chunks())
            )
            is_match = self._reaches(
                overlaps.count(row, candidates), sizes[row] + sizes[candidates]
            )
            for group in np.unique(groups[candidates[is_match]]):
                edges.append((groups[row], group))
                groups[groups == group] = groups[row]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"one": src, "other": dst})

    def _plausible(self, *sketches_and_sizes: np.ndarray) -> np.ndarray:
        return JointEstimate(*sketches_and_sizes).may_reach(
            self.percent / 100, self.miss_rate
        )

    def _reaches(self, overlaps: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= self.percent * (total_sizes - overlaps)

    def _unpack(self, sketches: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        flat = np.frombuffer(
            b"".join(sketches.field("registers").to_pylist()), np.uint8
        )
        return flat.reshape(len(sketches), -1), sketches.field("n_shingles").to_numpy()

    def _band_values(self, registers: np.ndarray) -> np.ndarray:
        bands, rows = self.banding
        padded = np.zeros((len(registers), bands, 8), np.uint8)
        padded[:, :, :rows] = registers.reshape(-1, bands, rows)
        return padded.view(np.uint64)[:, :, 0]


class _OverlapCounter:
    """Computes intersection sizes between one set and many candidate sets at once."""

    def __init__(self, sets: Words):
        distinct, codes = factorize(sets.hashes)
        self.sets = Words(codes, sets.bounds)
        self.sizes = sets.counts
        self.marked = np.zeros(len(distinct), bool)

    def count(self, index: int, candidates: np.ndarray) -> np.ndarray:
        self.marked[self.sets.of(index)] = True
        codes = self.sets.hashes[
            concat_ranges(self.sets.bounds[candidates], self.sizes[candidates])
        ]
        overlaps = segment_sums(
            self.marked[codes], lengths_to_bounds(self.sizes[candidates])
        )
        self.marked[self.sets.of(index)] = False
        return overlaps
