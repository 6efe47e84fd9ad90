"""Hashed word n-gram keys and smoothed probabilities for a batch of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from carespine.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    factorize,
    mix64,
    concat_ranges,
    segment_sums,
)
from carespine.llm.count_filter import build_shard, read_counts
from carespine.llm.texts import WHITESPACE_RULE, Words, split_words

END_TOKEN = np.uint64(1)

# Maps n-gram keys to their stored counts and distinct successor counts.
Probe = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class Tokens:
    """A tokenized batch of texts: each text's words followed by an end token.

    An end token is also prepended to each text as the history of its first word. `depth` is a
    token's offset from that leading token.
    """

    def __init__(self, texts: pa.Array):
        words = split_words(texts, WHITESPACE_RULE)
        self.bounds = lengths_to_bounds(words.counts + 2)
        self.depth = concat_ranges(np.zeros(len(texts), np.int64), words.counts + 2)
        self.hashes = np.full(self.bounds[-1], END_TOKEN)
        self.hashes[concat_ranges(self.bounds[:-1] + 1, words.counts)] = words.hashes

    def predicted(self) -> Words:
        """Return the tokens, excluding each text's leading end token."""
        return Words(
            self.hashes[self.depth > 0], self.bounds - np.arange(len(self.bounds))
        )

    def tags(self) -> np.ndarray:
        """Return a 32-bit hash per token, enough to distinguish the successors of one history."""
        return self.hashes.astype(np.uint32)

    def keys(self, order: int) -> list[np.ndarray]:
        """Return the key of the n-gram ending at each token, for n from 1 to `order`.

        An n-gram stays within one text only if its last token has a depth of at least n - 1.
        """
        keys = [self.hashes]
        for _ in range(order - 1):
            keys.append(ngram_key(np.roll(keys[-1], 1), self.tags()))
        return keys

    def log10_probability(
        self, order: int, denominator: int, probe: Probe
    ) -> np.ndarray:
        """Return each text's log10 probability under Witten-Bell interpolation (method B).

        Given a history seen c times with s distinct successors, a token that followed it 1 + r
        times has probability (r + s * p) / c, where p is its probability at the next lower order.
        Unigrams use add-one smoothing. The stored count of a higher-order n-gram is its r.
        """
        keys = self.keys(order)
        unique_keys, codes = factorize(keys[0])
        counts, successor_counts = probe(unique_keys)
        probs = np.minimum((counts[codes] + 1) / denominator, 1)
        for history_length, ngram_keys in enumerate(keys[1:], start=1):
            history_codes = np.roll(codes, 1)
            known_indices = np.flatnonzero(
                (successor_counts[history_codes] > 0) & (self.depth >= history_length)
            )
            history_counts = counts[history_codes[known_indices]]
            n_successors = successor_counts[history_codes[known_indices]]
            suffix_counts = counts[codes]

            unique_keys, codes = factorize(ngram_keys)
            repeats, successor_counts = probe(unique_keys)
            # An n-gram is no more frequent than its prefix or suffix; this cap corrects most false positives.
            max_repeats = np.maximum(
                np.minimum(history_counts, suffix_counts[known_indices]) - 1, 0
            )
            capped_repeats = np.minimum(repeats[codes[known_indices]], max_repeats)
            history_counts = np.maximum(history_counts, capped_repeats + n_successors)
            probs[known_indices] = (
                capped_repeats + n_successors * probs[known_indices]
            ) / history_counts
            counts = repeats + 1
        return segment_sums(np.log10(probs) * (self.depth > 0), self.bounds)


def ngram_key(history_key: np.ndarray, tag: np.ndarray) -> np.ndarray:
    """Compute an n-gram's key from its history's key and its last token's tag."""
    return mix64(history_key * GOLDEN_GAMMA + tag)


def build_statistics_shard(
    keys: np.ndarray, counts: np.ndarray, successor_counts: np.ndarray
) -> np.ndarray:
    """Build the cells of a filter shard storing each n-gram's count and successor count."""
    return build_shard(
        np.concatenate([keys, mix64(~keys)]), np.concatenate([counts, successor_counts])
    )


def probe_statistics(
    cells: np.ndarray, shard_bounds: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each key's count and successor count in its shard (key modulo the shard count)."""
    shard_ids = keys.view(np.int64) % (len(shard_bounds) - 1)
    counts = read_counts(cells, shard_bounds, shard_ids, keys)
    successor_counts = np.zeros(len(keys))
    hit_indices = np.flatnonzero(counts)
    successor_counts[hit_indices] = read_counts(
        cells, shard_bounds, shard_ids[hit_indices], mix64(~keys[hit_indices])
    )
    return counts, successor_counts
