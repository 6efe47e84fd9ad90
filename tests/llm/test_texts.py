import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from carespine.llm.texts import (
    ALPHANUMERIC_RULE,
    WHITESPACE_RULE,
    iter_chunk_slices,
    split_words,
)
from tests.llm import brute

TEXTS = st.lists(
    st.none() | st.text("aAbZ09 \t\n\x0b\x00.-éÉ\xa0𠮷", max_size=40), max_size=6
)


@pytest.mark.parametrize(
    "rule, plain",
    [(WHITESPACE_RULE, brute.spaced_words), (ALPHANUMERIC_RULE, brute.plain_words)],
    ids=["spaces", "alphanumeric"],
)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(rule, plain, texts):
    words = split_words(pa.array(texts, pa.string()), rule)
    expected = [*map(plain, texts)]
    assert words.counts.tolist() == [*map(len, expected)]
    flat_words = sum(expected, [])
    hashes = words.hashes.tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_long_word_hash_depends_on_every_position():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(split_words(pa.array(variants), WHITESPACE_RULE).hashes)) == 100


@given(TEXTS)
def test_chunk_slices_cover_batch_in_order(texts):
    slices = iter_chunk_slices(pa.array(texts, pa.string()), 30)
    assert [text for chunk_slice in slices for text in texts[chunk_slice]] == texts
