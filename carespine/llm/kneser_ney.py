"""Interpolated Kneser-Ney character n-gram models, stored as sorted hash arrays."""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from carespine.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    factorize,
    lookup_sorted,
    mix64,
    segment_sums,
    window_hashes,
)

# A model is four arrays: sorted n-gram hashes, their discounted probabilities, sorted context
# hashes, and their backoff weights.
CharacterModel = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Unigrams back off to a uniform distribution over this many symbols, shared by all languages.
ALPHABET_SIZE = 65_536

_SPACE = 0x20
_GRAMS_AT_ONCE = 1 << 21


class NormalizedTexts:
    """Texts normalized to lowercase letters, with each run of non-letters collapsed to one space.

    Texts are left-padded with spaces so that every symbol ends exactly one n-gram.
    """

    def __init__(self, texts: pa.Array, order: int):
        padded = [f"{' ' * (order - 1)}{text or ''} " for text in texts.to_pylist()]
        symbols = _normalize_code_points(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        offsets = lengths_to_bounds([len(text) for text in padded])
        keep_mask = symbols != _SPACE
        keep_mask[1:] |= symbols[:-1] != _SPACE
        keep_mask[offsets[:-1, None] + np.arange(order - 1)] = True
        self.order = order
        self.symbols = symbols[keep_mask]
        self.bounds = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        self.lengths = np.diff(self.bounds) - (order - 1)

    def count_grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct n-grams of each chunk, as strings, with their counts."""
        for _, ngrams, codes in self._stretches():
            is_valid = ~_is_padding(ngrams)
            yield ngrams[is_valid].view(f"<U{self.order}")[:, 0], np.bincount(codes)[
                is_valid
            ]

    def bits(self, models: Sequence[CharacterModel]) -> np.ndarray:
        """Return the negative log2 likelihood of each text (row) under each model (column)."""
        totals = np.zeros((len(self.lengths), len(models)))
        for start, ngrams, codes in self._stretches():
            bounds = np.clip(self.bounds - start, 0, len(codes))
            is_valid = ~_is_padding(ngrams)
            for model_idx, probs in enumerate(probabilities(models, ngrams)):
                totals[:, model_idx] += segment_sums(
                    (-np.log2(probs) * is_valid)[codes], bounds
                )
        return totals

    def _stretches(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (start offset, distinct n-grams, n-gram index per position) for bounded chunks."""
        for start in range(0, len(self.symbols) - self.order + 1, _GRAMS_AT_ONCE):
            symbols = self.symbols[start : start + _GRAMS_AT_ONCE + self.order - 1]
            unique_hashes, codes = factorize(window_hashes(symbols, self.order))
            positions = np.empty(len(unique_hashes), np.intp)
            positions[codes] = np.arange(len(codes))
            yield start, sliding_window_view(symbols, self.order)[positions], codes


def fit_character_model(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Fit a model to distinct n-grams, given as rows of code points, and their counts.

    Lower-order n-grams use continuation counts: the number of distinct preceding symbols.
    """
    levels = []
    while ngrams.shape[1]:
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
        contexts, context_idx = np.unique(
            _hash_rows(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_idx, counts)
        backoff_weights = discount * np.bincount(context_idx) / totals
        discounted_probs = (counts - discount) / totals[context_idx]
        levels.append((_hash_rows(ngrams), discounted_probs, contexts, backoff_weights))
        suffixes = _hash_rows(ngrams[:, 1:])
        _, first_idx, counts = np.unique(
            suffixes, return_index=True, return_counts=True
        )
        ngrams = ngrams[first_idx, 1:]
    keys, probs, contexts, weights = map(np.concatenate, zip(*levels))
    key_order = np.argsort(keys)
    context_order = np.argsort(contexts)
    return (
        keys[key_order],
        probs[key_order],
        contexts[context_order],
        weights[context_order],
    )


def probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of each n-gram's last symbol given its context."""
    suffixes = [ngrams[:, start:] for start in reversed(range(ngrams.shape[1]))]
    hashes = [(_hash_rows(suffix), _hash_rows(suffix[:, :-1])) for suffix in suffixes]
    queries, inverse = np.unique(np.array(hashes).ravel(), return_inverse=True)
    for keys, model_probs, contexts, weights in models:
        discounted = lookup_sorted(keys, model_probs, queries, 0)
        backoff = lookup_sorted(contexts, weights, queries, 1)
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for ngram_idx, context_idx in inverse.reshape(len(suffixes), 2, -1):
            probs = discounted[ngram_idx] + backoff[context_idx] * probs
        yield probs


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.full(len(rows), GOLDEN_GAMMA)
    for column in rows.T:
        hashes = mix64(hashes + column)
    return hashes


def _is_padding(ngrams: np.ndarray) -> np.ndarray:
    """Flag n-grams that end in two spaces, which only occur in the padding between texts."""
    return (ngrams[:, -2:] == _SPACE).all(axis=1)


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    code_points = code_points.astype(np.intp)
    counts = np.bincount(code_points)
    lookup_table = np.full(len(counts), _SPACE, np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table[code_points]
