import random
import re

import numpy as np
import pytest

from carespine.llm import near_duplicates
from carespine.llm.arrays import lengths_to_bounds
from carespine.llm.jobs import near_duplicate_documents, read_corpus_table
from carespine.llm.set_sketch import Banding, JointEstimate, merge_sketches, sketch_sets
from tests.llm import brute
from tests.llm.tables import assert_same_rows


def make_word_sequence(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def make_templated_docs(suffix_lengths):
    """Build documents with 102 shared shingles and a unique suffix each.

    Two documents match at 85% similarity if their suffixes total 18 words or fewer.
    """
    starts = range(1_000, 1_000 + 50 * len(suffix_lengths), 50)
    suffixes = [
        make_word_sequence(start, start + count)
        for start, count in zip(starts, suffix_lengths)
    ]
    return [
        (doc_id, f"{make_word_sequence(0, 104)} {suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]


def make_edited_copies(edit_counts):
    """Build synthetic variants of a 100-shingle document.

    A variant matches the original at 85% similarity if at most two words are replaced.
    """
    rng, docs = random.Random(0), []
    for doc_id, count in enumerate(edit_counts):
        words = make_word_sequence(0, 102).split()
        for position in rng.sample(range(2, 100, 3), count):
            words[position] = f"v{doc_id}x{position}"
        docs.append((doc_id, " ".join(words)))
    return docs


def build_sketches(*sets, registers=352):
    return sketch_sets(
        np.concatenate(sets), lengths_to_bounds([*map(len, sets)]), registers
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    expected = brute.find_duplicate_groups(sample_docs, 3, 85)
    assert_same_rows(near_duplicate_documents(spark, sample_dir), expected)


def test_finds_all_matches_among_many_variants_near_threshold(
    spark, folder, as_if_huge, monkeypatch
):
    """Duplicate pairs share every bucket with a text that matches neither, so only tiles link them."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 25_000)
    rng = random.Random(0)
    texts = [make_word_sequence(0, 100)] * 40
    for pair_index in range(60):
        suffix = [f"v{pair_index}x{position}" for position in range(rng.randint(8, 19))]
        texts += [" ".join([texts[0], *suffix[:-2]]), " ".join([texts[0], *suffix])]
    texts += [
        make_word_sequence(1_000 + offset, 1_100 + offset)
        for offset in range(0, 200, 5)
    ]
    docs = list(enumerate(texts))
    result = near_duplicate_documents(spark, folder(documents=docs))
    assert_same_rows(result, brute.find_duplicate_groups(docs, 3, 85))


def test_templated_docs_are_compared_only_with_viable_candidates(
    spark, folder, monkeypatch
):
    assignments_per_member = []
    assign_tiles = near_duplicates._seats

    def spy_assign_tiles(members):
        assignments_per_member.append(assign_tiles(members).count() / members.count())
        return assign_tiles(members)

    monkeypatch.setattr(near_duplicates, "_seats", spy_assign_tiles)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20_000)
    docs = make_templated_docs([*[30, 19, 18, 13, 12, 11, 10] * 60, 9, 9, 7])
    expected = brute.find_duplicate_groups(docs, 3, 85)
    assert sum(not row[-1] for row in expected) == 122
    assert_same_rows(near_duplicate_documents(spark, folder(documents=docs)), expected)
    assert assignments_per_member[0] < 2


@pytest.mark.parametrize("edits, groups", [((2, 2), 1), ((1, 3), 101)])
def test_edited_copies_and_outliers_need_no_tile_assignments(
    spark, folder, monkeypatch, edits, groups
):
    """The original document comes last so that it is never the first node in a bucket."""
    assignment_counts = []
    assign_tiles = near_duplicates._seats

    def spy_assign_tiles(members):
        assignment_counts.append(assign_tiles(members).count())
        return assign_tiles(members)

    monkeypatch.setattr(near_duplicates, "_seats", spy_assign_tiles)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20_000)
    docs = make_edited_copies([*edits * 100, 0])
    expected = brute.find_duplicate_groups(docs, 3, 85)
    assert sum(row[-1] for row in expected) == groups
    assert_same_rows(near_duplicate_documents(spark, folder(documents=docs)), expected)
    assert assignment_counts == [0]


def test_each_member_to_bucket_join_runs_once(spark, folder, monkeypatch):
    """Members are joined to their bucket's pivot, layout, centre and pruned layout."""
    plans = []
    materialize = near_duplicates.materialize

    def spy_materialize(df, label):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr(near_duplicates, "materialize", spy_materialize)
    docs = make_templated_docs([30, 19, 12, 7] * 15)
    result = near_duplicate_documents(spark, folder(documents=docs))
    assert_same_rows(result, brute.find_duplicate_groups(docs, 3, 85))
    assert len(re.findall("Join Inner.*_other_bucket", "".join(plans))) == 4


@pytest.mark.parametrize("own_words", [(9, 9), (0, 18)])
def test_pruning_keeps_pair_exactly_at_threshold(spark, folder, monkeypatch, own_words):
    """Pivot links are disabled, so the pair must be found in a tile."""
    pivot_links = near_duplicates._pivot_links
    monkeypatch.setattr(
        near_duplicates, "_pivot_links", lambda *args: pivot_links(*args).limit(0)
    )
    monkeypatch.setattr(near_duplicates, "BUSY_TILES", 0)
    docs = make_templated_docs([*[19] * 60, *own_words])
    expected = brute.find_duplicate_groups(docs, 3, 85)
    assert [row[0] for row in expected if not row[-1]] == [61]
    assert_same_rows(near_duplicate_documents(spark, folder(documents=docs)), expected)


def test_handles_edge_case_documents_and_threshold_boundary(spark, folder):
    texts = [
        None,
        None,
        "",
        " ",
        "One",
        "one\n",
        "a b",
        "A\tB",
        "b a",
        "a b a",
        "É",
        "é",
    ]
    texts += [
        make_word_sequence(0, 19),
        make_word_sequence(0, 22),
        make_word_sequence(100, 118),
        make_word_sequence(100, 121),
    ]
    texts += [
        make_word_sequence(0, 200_000),
        make_word_sequence(5, 200_000),
        "la " * 100_000,
        "la la la",
    ]
    docs = [
        *enumerate(texts),
        (4, "One"),
        (4, "unrelated"),
        (None, "ONE"),
        (None, "nameless"),
    ]
    result = near_duplicate_documents(spark, folder(documents=docs))
    assert_same_rows(result, brute.find_duplicate_groups(docs, 3, 85))
    assert near_duplicate_documents(spark, folder(documents=[])).isEmpty()


def test_deduplication_keeps_one_row_per_group(spark, folder):
    rows = [
        (3, make_word_sequence(0, 50)),
        (2, make_word_sequence(1, 50)),
        (2, make_word_sequence(1, 50)),
        (None, make_word_sequence(0, 50)),
    ]
    rows += [
        (4, make_word_sequence(20, 70)),
        (5, None),
        (6, None),
        (8, "copy"),
        (7, "copy"),
    ]
    docs = read_corpus_table(spark, folder(documents=rows), "documents")
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, [rows[1], *rows[4:7], rows[8]])


def test_merged_sketches_equal_sketch_of_union():
    hashes = np.random.default_rng(0).integers(0, 2**64, 3_000, np.uint64)
    for split in (1, 40, 2_000):
        left, right, union = build_sketches(
            hashes[:split], hashes[split // 2 :], hashes
        )
        assert (merge_sketches(left, right) == union).all()


@pytest.mark.parametrize(
    "size, other_size, shared", [(37, 37, 34), (900, 500, 400), (3, 3, 0)]
)
def test_joint_estimate_is_accurate_with_no_false_negatives(size, other_size, shared):
    union_size = size + other_size - shared
    hashes = np.random.default_rng(1).integers(0, 2**64, (300, union_size), np.uint64)
    left = build_sketches(*hashes[:, :size])
    right = build_sketches(*hashes[:, -other_size:])
    estimate = JointEstimate(left, right, np.full(300, size), np.full(300, other_size))
    assert (left == right).mean() >= shared / union_size - 0.005
    assert abs(estimate.similarity - shared / union_size).mean() < 0.025
    assert estimate.may_reach(shared / union_size, 1e-6).all()
    assert not estimate.may_reach(min(shared / union_size + 0.25, 1), 1e-6).any()


@pytest.mark.parametrize("similarity", [0.1, 0.5, 0.8, 0.85, 1.0])
def test_banding_meets_target_false_negative_rate(similarity):
    bands, rows_per_band = Banding.for_threshold(similarity, 1e-6)
    assert (1 - similarity**rows_per_band) ** bands <= 1e-6
