from collections import Counter

import pytest
from pyspark.sql import functions as F

from carespine.llm import mixing
from carespine.llm.jobs import cycling_weights, read_corpus_table, source_mixture
from carespine.llm.mixing import Mixture, mix_sources, plan_mixture
from tests.llm import brute
from tests.llm.tables import assert_same_rows
from tests.support.compare import to_sorted_rows

# Capping the first small source pushes the next one over its cap too.
DOCUMENTS_PER_SOURCE = {"B": 900, "a": 4, "b": 130, "é": 200, None: 70}
DOCS = [
    (1_000 * source_index + doc_index, "word " * (1 + doc_index % 19), None, source)
    for source_index, (source, count) in enumerate(DOCUMENTS_PER_SOURCE.items())
    for doc_index in range(count)
]


def assert_near_targets(result, docs):
    rows = result.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    assert_same_rows(
        result, [(doc[0], len(brute.spaced_words(doc[1]))) for doc in docs]
    )
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = brute.compute_source_targets(
        source_sizes, {source: 1 + n % 3 for n, source in enumerate(sources)}
    )
    max_doc_size = max(row.size for row in rows)
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert (
            row.copies <= 3
            and abs(row.copies - row.target / max(row.source_size, 1)) < 1
        )
        assert abs(sampled_sizes[row.source] - row.target) <= max_doc_size / 2


def test_sample_mixture_is_within_tolerance_of_targets(spark, sample_dir, sample_docs):
    assert_near_targets(source_mixture(spark, sample_dir), sample_docs)


def test_redistributes_excess_until_no_source_exceeds_cap(spark, folder, as_if_huge):
    assert_near_targets(source_mixture(spark, folder(documents=DOCS)), DOCS)


def test_handles_edge_case_documents(spark, folder):
    docs = [
        (1, None, None, "empty"),
        (None, "a", None, ""),
        (2, "w " * 300_000),
        *[(3, "a b")] * 2,
    ]
    assert_near_targets(source_mixture(spark, folder(documents=docs)), docs)
    assert source_mixture(spark, folder(documents=[])).isEmpty()


def test_mixture_matches_plan_and_depends_only_on_seed(spark, folder, monkeypatch):
    docs = read_corpus_table(spark, folder(documents=DOCS), "documents")
    plan = to_sorted_rows(
        plan_mixture(docs, Mixture(cycling_weights)).select("doc_id", "copies")
    )
    monkeypatch.setattr(mixing, "STRETCH_BITS", 2)
    mixed_df = mix_sources(docs.repartition(5), Mixture(cycling_weights))
    assert mixed_df.columns == docs.columns
    expected = [(doc_id, epoch) for doc_id, copies in plan for epoch in range(copies)]
    assert to_sorted_rows(mixed_df["doc_id", "epoch"]) == expected
    assert (
        to_sorted_rows(
            plan_mixture(docs, Mixture(cycling_weights, seed=1))["doc_id", "copies"]
        )
        != plan
    )


def test_caps_budget_at_max_epochs_and_drops_sources_with_null_weight(spark, folder):
    docs = read_corpus_table(spark, folder(documents=DOCS), "documents")
    weight = F.when(F.col("source") == "a", 0.5)
    mixture = Mixture(
        lambda sources: sources.withColumn("weight", weight), budget=9, max_epochs=2
    )
    assert to_sorted_rows(
        mix_sources(docs, mixture).groupBy("source").agg(F.count("*"))
    ) == [("a", 8)]
