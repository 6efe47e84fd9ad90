import math
import random
import time
from collections import Counter

import numpy as np
import pytest

from carespine.llm import count_filter, lm_scoring
from carespine.llm.jobs import language_model_scores
from carespine.llm.lm_scoring import score_documents, train_language_model
from tests.llm import brute
from tests.support.compare import assert_same_table, to_sorted_rows
from tests.support.sessions import list_shuffle_files, measure_shuffle_write_bytes

EDGE_CASE_DOCS = [
    *enumerate(
        [None, "", " \t\n", "A a É é", "</s> a\xa0b", "a b " * 150_000, "x" * 300_000]
        * 3
    ),
    (3, "A a É é"),
    (None, "b a"),
]


def assert_unigram_columns(rows, docs):
    expected = sorted(
        brute.compute_unigram_scores(docs), key=lambda row: (row[0] is None, row[0])
    )
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row[5] for row in rows] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row[6] <= 0 for row in rows)


def test_model_outperforms_unigram_baseline_on_held_out_docs(
    spark, sample_dir, sample_docs
):
    rows = to_sorted_rows(language_model_scores(spark, sample_dir))
    assert_unigram_columns(rows, sample_docs)
    assert sum(row[6] - row[5] for row in rows if row[1]) > 0


@pytest.mark.parametrize(
    "docs", [EDGE_CASE_DOCS, [(0, "nothing to learn from")], []], ids=len
)
def test_handles_edge_case_documents(spark, folder, docs):
    assert_unigram_columns(
        to_sorted_rows(language_model_scores(spark, folder(documents=docs))), docs
    )


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    counts = rng.zipf(1.5, len(keys))
    cells = count_filter.build_shard(keys, counts)
    bounds = np.array([0, len(cells)])
    quantised = count_filter.quantise(counts)
    shard_ids = np.zeros(len(keys), int)
    estimates = count_filter.read_counts(cells, bounds, shard_ids, keys)
    assert (abs(quantised / counts - 1) <= 0.25).all()
    assert (estimates >= quantised).all() and (estimates > quantised).mean() < 0.015
    assert (
        count_filter.read_counts(cells, bounds, shard_ids, absent_keys) > 0
    ).mean() < 0.015


def witten_bell_log_prob(train_texts, text, order):
    """Return the Witten-Bell smoothed log10 probability of a text, using exact n-gram counts."""

    def iter_ngrams(text):
        tokens = [None, *text.split(), None]
        for end in range(2, len(tokens) + 1):
            yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]

    counts = Counter(
        ngram for doc in train_texts for ngrams in iter_ngrams(doc) for ngram in ngrams
    )
    successors = Counter(ngram[:-1] for ngram in counts)
    denominator = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    log_prob = 0
    for unigram, *higher_order_ngrams in iter_ngrams(text):
        prob = (counts[unigram] + 1) / denominator
        for ngram in higher_order_ngrams:
            if context_count := counts[ngram[:-1]]:
                prob = (
                    max(counts[ngram] - 1, 0) + successors[ngram[:-1]] * prob
                ) / context_count
        log_prob += math.log10(prob)
    return log_prob


def test_broadcast_and_sharded_scores_match_witten_bell_reference(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "KEYS_PER_SHARD", 40)
    phrases = [
        "the cat sat",
        "on the mat",
        "a dog ran",
        "to the door",
        "and",
        "then it slept",
    ]
    texts = [" ".join(random.Random(seed).choices(phrases, k=30)) for seed in range(30)]
    texts += [" ".join(reversed(texts[0].split())), "never seen before", texts[0], None]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    model = train_language_model(docs.filter("doc_id < 25"), order=3)
    assert model.shard_count > 2

    broadcast_df = score_documents(docs, model)
    scores = [row[-1] for row in to_sorted_rows(broadcast_df)]
    assert scores == pytest.approx(
        [witten_bell_log_prob(texts[:25], t or "", 3) for t in texts], rel=0.12
    )
    assert scores[30] < 3 * scores[0]
    sharded_df = score_documents(
        docs, model, max_broadcast_bytes=0, max_broadcast_words=3
    )
    assert_same_table(sharded_df, broadcast_df)


@pytest.fixture
def prose(spark):
    """Return a DataFrame of synthetic documents with 200,000 words in total."""
    vocabulary = [f"w{i}" for i in range(3_000)]
    texts = [
        " ".join(random.Random(seed).choices(vocabulary, k=500)) for seed in range(400)
    ]
    return spark.createDataFrame(enumerate(texts), "doc_id long, text string")


def test_sharded_scoring_shuffles_few_bytes_per_word(spark, prose):
    model = train_language_model(prose)
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: score_documents(prose, model, 0).collect()
    )
    assert shuffle_bytes < 20 * 200_000


def test_chunked_sharded_scoring_matches_broadcast_on_edge_cases(
    spark, prose, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "KEYS_PER_SHARD", 500)
    monkeypatch.setattr(lm_scoring, "_SCORING_BYTES", 200_000)
    docs = prose.union(spark.createDataFrame(EDGE_CASE_DOCS, prose.schema))
    model = train_language_model(docs.filter("doc_id % 5 > 0"), order=4)
    sharded_df = score_documents(
        docs, model, max_broadcast_bytes=0, max_broadcast_words=3
    )
    assert_same_table(sharded_df, score_documents(docs, model, max_broadcast_words=3))


def test_training_cleans_up_shuffle_files(spark, prose):
    files_before = list_shuffle_files(spark)
    train_language_model(prose)
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
