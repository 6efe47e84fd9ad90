import itertools
import math

import numpy as np
import pytest

from carespine.llm import neighbours
from carespine.llm.jobs import embedding_neighbours, read_corpus_table
from carespine.llm.proximity_graph import robust_prune
from tests.support.compare import to_sorted_rows


def generate_vectors(distribution):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4_000, 64))
    if distribution == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (len(vectors), 1))
    if distribution == "a third near copies":
        vectors[::3] = vectors[1] + 0.03 * vectors[::3]
    if distribution == "a third copies":
        vectors[::3] = vectors[1]
    if distribution == "tight clusters":
        vectors = vectors[rng.integers(0, 12, len(vectors))] + 0.1 * vectors
    return vectors.astype(np.float32)


@pytest.mark.parametrize(
    "shape",
    [
        "even",
        "uneven lengths",
        "a third near copies",
        "a third copies",
        "tight clusters",
    ],
)
def test_recall_against_brute_force(spark, folder, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 150)
    vectors = generate_vectors(shape)
    embeddings_df = read_corpus_table(
        spark, folder(embeddings=enumerate(vectors)), "embeddings"
    )
    index = neighbours.build_index(embeddings_df, shard_size=2_500)
    rows = to_sorted_rows(
        neighbours.search_index(
            index, embeddings_df.filter("vec_id % 20 = 0"), count=20
        )
    )

    query_ids, exact_scores = range(0, len(vectors), 20), {}
    assert [row[:2] for row in rows] == list(itertools.product(query_ids, range(1, 21)))
    for query_id in query_ids:
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        exact_scores |= {
            (query_id, vec_id): scores[vec_id]
            for vec_id in np.argsort(-scores, kind="stable")[:20]
        }
    assert (
        np.mean(
            [
                exact_scores.get((query_id, vec_id)) == score
                for query_id, _, vec_id, score in rows
            ]
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark, folder):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [-math.inf, 1]]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (1, [2, -5]),
        (2, [2]),
        (4, [-1, 0, 7]),
    ]
    rows += [
        (None, [9, 9]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    actual = to_sorted_rows(embedding_neighbours(spark, folder(embeddings=rows)))
    assert actual == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 4, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(1, [1]), (2, [1])]], ids=len)
def test_returns_no_rows_without_queries_or_candidates(spark, folder, rows):
    assert embedding_neighbours(spark, folder(embeddings=rows)).isEmpty()


def test_pruning_prefers_diverse_edges_and_slack_keeps_long_range_edges():
    points = np.array([[0], [1], [1.5], [-2], [30], [0]], np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 2, 1, 0]])
    assert robust_prune(points, node, candidates, 5, slack=1.0).tolist() == [
        [1, 3, 2, 4, 5]
    ]
    assert robust_prune(points, node, candidates, 5, slack=1.2).tolist() == [
        [1, 3, 4, 2, 5]
    ]
