"""Chunk text batches and tokenize them into word hashes within a task.

Each word is represented by a 64-bit hash of its bytes, which avoids creating a Python object per
word. The collision probability for two different words is about 1 in 10^19.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from carespine.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    run_bounds,
)

# Texts are processed in chunks of about this many bytes to bound a task's working memory.
CHUNK_BYTES = 1 << 20

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that maps separators to spaces and A-Z to a-z."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


# Tokenization rules: split on ASCII whitespace only, or on any non-alphanumeric ASCII character.
WHITESPACE_RULE = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_RULE = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


class Words(NamedTuple):
    """Flattened hashes for a batch of texts; text i has `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]


def split_words(texts: pa.Array, rule: bytes) -> Words:
    """Tokenize each text into word hashes, lowercasing A-Z. A null text produces no words."""
    data, starts, lengths, bounds = _locate_words(texts, rule)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_ids = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ids] - 1) // 8
    word_ids = np.repeat(long_ids, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(long_ids), tail_counts)
    tails = hash_chunks(starts[word_ids] + offsets, lengths[word_ids] - offsets)
    hashes[long_ids] = mix64(
        hashes[long_ids] + np.add.reduceat(tails, lengths_to_bounds(tail_counts)[:-1])
    )
    return Words(hashes, bounds)


def count_words(texts: pa.Array, rule: bytes) -> np.ndarray:
    """Count the words in each text."""
    *_, bounds = _locate_words(texts, rule)
    return np.diff(bounds)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about `chunk_bytes` bytes each, without splitting any text."""
    starts = lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    bounds = run_bounds(starts // chunk_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def make_text_udf(
    kernel: Callable[..., pa.Array], result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` to size-bounded chunks of a text column.

    Additional columns are sliced at the same row boundaries and passed to `kernel`.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        slices = iter_chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [kernel(*(column[rows] for column in columns)) for rows in slices]
        )

    apply.__name__ = kernel.__name__
    return F.arrow_udf(apply, result_type)


def text_digest(text: Column | str) -> Column:
    """Return a 16-byte digest of the text for use as a join key. Null is treated as empty."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def _locate_words(
    texts: pa.Array, rule: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    raw = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *raw, b" " * 8]).translate(rule)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = transitions[::2] + 1
    bounds = np.searchsorted(starts, lengths_to_bounds([len(text) + 1 for text in raw]))
    return data, starts, transitions[1::2] - transitions[::2], bounds
