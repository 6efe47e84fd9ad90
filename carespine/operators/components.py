"""Connected components by iterative graph contraction.

Each task contracts its partition's edges into stars around local roots. A node that appears in
several partitions connects their roots, and those edges form the next, smaller graph. Roots are
chosen by a different hash at each level, so each level eliminates a constant fraction of the nodes
and the number of levels is logarithmic for any topology. The edge count never grows, and a
high-degree node costs one row per task. Once few edges remain, a single task processes them.
"""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespine.operators.joins import salted_join
from carespine.runtime.scratch import materialize, replace_materialized
from carespine.runtime.settings import ROWS_PER_GROUP

# Number of edges a task contracts at a time, which bounds its memory usage.
EDGES_PER_CHUNK = 1_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list of non-null ids with its `component`.

    Ids are strings or integers. The label is the id of an arbitrary member of the component.
    """
    levels = []
    for level in itertools.count():
        edges = materialize(edges.toDF("one", "other"), "edges")
        if edges.count() <= min(
            ROWS_PER_GROUP.get(edges.sparkSession), EDGES_PER_CHUNK
        ):
            stars = _contract_partitions(
                _with_node_ranks(edges, level).coalesce(1)
            ).toDF("node", "component")
            levels.append(replace_materialized(edges, stars, "stars"))
            break
        # Partition edges by their higher-ranked endpoint; rebalancing splits skewed partitions.
        keyed_edges = _with_node_ranks(edges, level).withColumn(
            "home", F.greatest("one_rank", "other_rank")
        )
        stars = replace_materialized(
            edges, _contract_partitions(keyed_edges.hint("rebalance", "home")), "stars"
        )
        roots = stars.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("roots")
        )
        roots = replace_materialized(stars, roots, "roots").withColumn(
            "component", F.col("roots")[0]
        )
        levels.append(roots.select("node", "component"))
        edges = (
            roots.select("component", F.explode("roots"))
            .filter("col <> component")
            .distinct()
        )

    labels = levels.pop()
    for finer in reversed(levels):
        merged = salted_join(
            finer, labels.toDF("component", "merged"), ["component"], "left"
        )
        labels = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return materialize(labels, "components") if levels else labels


def _with_node_ranks(edges: DataFrame, level: int) -> DataFrame:
    return edges.select(
        "one",
        "other",
        F.xxhash64("one", F.lit(level)).alias("one_rank"),
        F.xxhash64("other", F.lit(level)).alias("other_rank"),
    )


def _contract_partitions(ranked_edges: DataFrame) -> DataFrame:
    id_type = ranked_edges.schema["one"].dataType.simpleString()
    return ranked_edges.mapInArrow(_contract_batches, f"node {id_type}, root {id_type}")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= EDGES_PER_CHUNK:
            yield _find_local_roots(pa.Table.from_batches(chunk))
            chunk, num_rows = [], 0
    if num_rows:
        yield _find_local_roots(pa.Table.from_batches(chunk))


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its connected component within `edges`."""
    endpoints = pa.concat_arrays(
        edges["one"].chunks + edges["other"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    nodes = endpoints.dictionary
    ranks = np.empty(len(nodes), np.int64)
    ranks[codes] = np.concatenate(
        [edges["one_rank"].to_numpy(), edges["other_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[codes], 2)

    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return pa.record_batch(
        {"node": nodes.take(rank_order), "root": nodes.take(rank_order[root])}
    )
