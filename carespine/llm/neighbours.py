"""Approximate maximum inner product search, with one robust-pruned proximity graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so identical vectors are spread
across shards and deduplicated to one point within each. Queries are sent to every shard in blocks
of bounded size. Beam search results are rescored in double precision on the original vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.llm.arrays import (
    lengths_to_bounds,
    list_array,
    matrix_rows,
    concat_ranges,
)
from carespine.llm.proximity_graph import beam_search, build_graph
from carespine.operators.dedup import deduplicate_by_key, top_n_per_key
from carespine.runtime.scratch import materialize

QUERIES_PER_BLOCK = 8_192

_POINT_SCHEMA = "shard long, point long, ids array<long>, vector array<double>, neighbours array<int>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table with one row of ids and neighbours per shard and distinct vector."""

    points: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    shard_size: int = 8_192,
    degree: int = 32,
    beam_width: int = 64,
    slack: float = 1.2,
) -> VectorIndex:
    """Index every valid row of `vectors` (vec_id, embedding).

    A row is invalid if its id or vector is null, or the vector is empty, all zero, or has a null
    or non-finite component. Rows are deduplicated by id, keeping the vector that sorts first.
    Shorter vectors are zero-padded. Other columns are ignored.
    """

    def build_shard_graph(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        unique_vectors, point_ids = np.unique(
            _to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        unique_vectors = unique_vectors[permutation]
        point_ids = np.argsort(permutation)[point_ids]
        ids = rows["id"].to_numpy()[np.argsort(point_ids, kind="stable")]
        return pa.table(
            {
                "shard": rows["shard"][: len(unique_vectors)],
                "point": np.arange(len(unique_vectors)),
                "ids": list_array(ids, lengths_to_bounds(np.bincount(point_ids))),
                "vector": matrix_rows(unique_vectors),
                "neighbours": matrix_rows(
                    build_graph(unique_vectors, degree, beam_width, slack)
                ),
            }
        )

    n_shards = vectors.count() // shard_size + 1
    rows = _filter_valid_vectors(vectors).withColumn(
        "shard", _hash_partition_id(n_shards)
    )
    points = rows.groupBy("shard").applyInArrow(build_shard_graph, _POINT_SCHEMA)
    return VectorIndex(materialize(points, "index"), n_shards)


def search_index(
    index: VectorIndex, queries: DataFrame, count: int = 10, beam_width: int = 96
) -> DataFrame:
    """Find `count` approximate nearest neighbours per valid row of `queries` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the exact inner product. Ties go to the
    smaller vec_id, and the row with the query's own id is excluded. If there are fewer candidates,
    all are returned. Queries are validated and deduplicated as in `build_index`.
    """

    def search_shard(points: pa.Table, query_block: pa.Table) -> pa.Table:
        if not points.num_rows or not query_block.num_rows:
            return _RESULT_SCHEMA.empty_table()
        points = points.sort_by("point")
        vectors = _to_matrix(points["vector"])
        query_vectors = _to_matrix(query_block["vector"], vectors.shape[1])
        candidates = beam_search(
            vectors,
            _to_matrix(points["neighbours"]),
            query_vectors,
            max(beam_width, count + 1),
        )
        scores = np.zeros(candidates.shape)
        for query_coords, point_coords in zip(
            query_vectors.T, np.ascontiguousarray(vectors.T)
        ):
            scores += query_coords[:, None] * point_coords[candidates]
        return _top_k_rows(
            points["ids"], query_block["id"].to_numpy(), candidates, scores, count
        )

    n_blocks = queries.count() // QUERIES_PER_BLOCK + 1
    query_rows = _filter_valid_vectors(queries).withColumns(
        {
            "block": _hash_partition_id(n_blocks),
            "shard": _explode_partition_ids(index.shards),
        }
    )
    points = index.points.withColumn("block", _explode_partition_ids(n_blocks))
    cogrouped = points.groupBy("shard", "block").cogroup(
        query_rows.groupBy("shard", "block")
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    top_k = top_n_per_key(
        shard_results, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    rows = rows.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return deduplicate_by_key(rows, ["id"])


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1).cast("long")))


def _to_matrix(lists: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert lists to matrix rows, truncated or zero-padded to `width` (default: the longest)."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _top_k_rows(
    ids: pa.ChunkedArray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
    count: int,
) -> pa.Table:
    """Expand each query's candidate points to its top `count` rows; a point may have many ids."""
    ids = ids.combine_chunks()
    flat_ids = ids.flatten().to_numpy()
    lengths = ids.value_lengths().to_numpy()
    starts = lengths_to_bounds(lengths)[:-1]
    capped_lengths = np.minimum(lengths, count + 1)
    results = []
    for query_id, points, point_scores in zip(query_ids, candidates, scores):
        row_ids = flat_ids[concat_ranges(starts[points], capped_lengths[points])]
        row_scores = np.repeat(point_scores, capped_lengths[points])
        order = np.lexsort((row_ids, -row_scores))
        top_k = order[row_ids[order] != query_id][:count]
        results.append(
            (np.full(len(top_k), query_id), row_ids[top_k], row_scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )
