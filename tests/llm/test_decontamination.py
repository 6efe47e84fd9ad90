import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from carespine.llm import decontamination
from carespine.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    winnow,
)
from carespine.llm.jobs import benchmark_contamination, read_corpus_table
from tests.llm import brute
from tests.llm.tables import assert_same_rows
from tests.support.compare import to_sorted_rows

PASSAGE = "a b c d e f g h i j k l"


def make_random_text(seed, length):
    return " ".join(random.Random(seed).choices(["x", "Y,"], k=length))


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_docs):
    items = to_sorted_rows(read_corpus_table(spark, sample_dir, "benchmark"))
    expected = brute.compute_contamination(sample_docs, items)
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)


def test_finds_items_of_every_length_with_saturated_filter(
    spark, folder, as_if_huge, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BYTES", 8)
    items = [(length, make_random_text(-length, length)) for length in range(4, 24)]
    docs = [(i, make_random_text(i + 99, i % 40)) for i in range(300)]
    result = benchmark_contamination(spark, folder(documents=docs, benchmark=items))
    assert_same_rows(result, brute.compute_contamination(docs, items))


def test_common_prefix_counts_only_within_full_ngram_match(spark, folder, as_if_huge):
    prefix = "choose the one right answer to the following question"
    items = [(i, f"{prefix} q{i % 50} of set s{i}") for i in range(200)]
    docs = [(i, f"d{i} {prefix} q{i} of set s{i}") for i in range(300)]
    expected = brute.compute_contamination(docs, items)
    assert [row[3] for row in expected] == [4] * 50 + [0] * 250
    result = benchmark_contamination(spark, folder(documents=docs, benchmark=items))
    assert_same_rows(result, expected)


@pytest.mark.parametrize("has_docs, has_items", [(1, 1), (1, 0), (0, 1)])
def test_handles_edge_case_rows(spark, folder, has_docs, has_items):
    items = [
        (10, PASSAGE),
        (9, PASSAGE),
        (9, PASSAGE),
        (None, "Solo"),
        (1, None),
        (2, "?!"),
    ]
    items = [*items, (3, "z " * 12), (4, "É two")] * has_items
    texts = [None, "", "a b c d e", "f g h i j", "solo!", "é two É TWO", "z " * 20_000]
    docs = [
        *enumerate(texts),
        (7, "w " * 300_000 + PASSAGE),
        *[(None, PASSAGE)] * 2,
    ] * has_docs
    result = benchmark_contamination(spark, folder(documents=docs, benchmark=items))
    assert_same_rows(result, brute.compute_contamination(docs, items))


def test_reports_overlap_spans_and_drops_contaminated_rows(spark, folder):
    rows = [
        (1, f"so {PASSAGE} and {PASSAGE[:19]}"),
        (2, PASSAGE[:17]),
        (3, None),
        (3, None),
    ]
    data_dir = folder(documents=rows, benchmark=[(5, PASSAGE)])
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlap = find_benchmark_overlaps(docs, items).filter("doc_id = 1").first()
    assert (overlap.spans, overlap.item_ids) == ([(1, 13), (14, 24)], [5])
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs, rows[1:])


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 6))
def test_winnowing_selects_minima_of_every_window(values, width):
    windows = [range(start, start + width) for start in range(len(values) - width + 1)]
    min_indices = {
        i for w in windows for i in w if values[i] == min(values[j] for j in w)
    }
    assert winnow(np.array(values, np.uint64), width).tolist() == sorted(min_indices)
