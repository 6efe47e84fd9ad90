"""Modularity-based community detection by greedy merging followed by local refinement.

At each level, every community selects the neighbour with the highest modularity gain and merges
into it if that neighbour is larger; the graph is then contracted. Refinement then reassigns
individual nodes to better communities. Ties are broken by hashes of ids, so the result is
deterministic.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespine.operators.edges import symmetrize_edges, compute_degrees
from carespine.operators.joins import salted_join
from carespine.operators.skew import SkewedKeys, find_skewed_keys
from carespine.runtime.scratch import materialize, release, replace_materialized

# Stop merging or refining when the gain falls below this fraction of the modularity so far. An
# absolute tolerance would stop too early: in a dense graph, the first levels gain very little.
MIN_GAIN = 0.005


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Return `degree` and `community` per `node`, given distinct undirected edges without self-loops."""
    directed_edges = symmetrize_edges(edges).withColumn("weight", F.lit(1).cast("long"))
    volume = 2 * edges.count()
    if not volume:
        return compute_degrees(edges).withColumn("community", F.col("node"))

    graph, levels, gains = directed_edges, [], []
    while True:
        skewed_keys = find_skewed_keys(graph, ["node"])
        merges = materialize(_find_best_merges(graph, skewed_keys, volume), "merges")
        levels.append(merges)
        gains.append(merges.agg(F.sum("gain")).first()[0])
        if gains[-1] <= MIN_GAIN * sum(gains):
            break
        graph = _remap_ids(
            _remap_ids(graph, "node", merges, skewed_keys),
            "neighbour",
            merges,
            skewed_keys,
        )
        graph = graph.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
        graph = materialize(graph, "contracted")

    merged = reduce(
        lambda coarser, finer: _remap_ids(finer, "target", coarser), reversed(levels)
    )
    return _refine_communities(
        directed_edges,
        volume,
        merged.selectExpr("node", "size AS degree", "target AS community"),
    )


def _find_best_merges(
    graph: DataFrame, skewed_keys: SkewedKeys, volume: int
) -> DataFrame:
    """Return each community's `size`, merge `target` and modularity `gain`.

    A community that is the target of a proposed merge does not move and maps to itself.
    """
    sizes = graph.groupBy("node").agg(F.sum("weight").alias("size"))
    candidates = graph.filter("node <> neighbour")
    candidates = salted_join(
        candidates, sizes.toDF("neighbour", "other"), ["neighbour"], heavy=skewed_keys
    )
    candidates = salted_join(candidates, sizes, ["node"], heavy=skewed_keys).selectExpr(
        "node",
        "neighbour AS target",
        f"weight - size * (other / {volume}) AS gain",
        "other > size OR (other = size AND xxhash64(neighbour) > xxhash64(node)) AS upward",
    )
    best = F.max(
        F.struct("gain", F.xxhash64("target").alias("tie"), "target", "upward")
    )
    proposals = (
        candidates.filter("gain > 0")
        .groupBy("node")
        .agg(best.alias("best"))
        .filter("best.upward")
    )
    accepted = proposals.join(
        proposals.selectExpr("best.target AS node").distinct(), "node", "left_anti"
    )
    return sizes.join(accepted, "node", "left").selectExpr(
        "node",
        "size",
        "coalesce(best.target, node) AS target",
        "coalesce(best.gain, 0) AS gain",
    )


def _refine_communities(
    directed_edges: DataFrame, volume: int, membership: DataFrame
) -> DataFrame:
    """Move nodes to their best community until modularity converges.

    Only about half of the nodes may move per iteration, to keep neighbours from oscillating.
    """
    skewed_keys = find_skewed_keys(directed_edges, ["node"])
    best_membership = membership
    best_modularity = -1.0
    membership = materialize(membership, "members")
    for iteration in itertools.count():
        move_scores = materialize(
            _score_node_moves(directed_edges, skewed_keys, volume, membership),
            "node-options",
        )
        modularity, estimated_gain = move_scores.selectExpr(
            f"sum(staying - degree * (degree / {volume})) / {volume}",
            f"2 * sum(best.pull - staying) / {volume}",
        ).first()
        if modularity <= best_modularity + MIN_GAIN / 10:
            break
        if iteration:
            release(best_membership)
        best_membership = membership
        best_modularity = modularity
        if estimated_gain <= MIN_GAIN * abs(modularity):
            break
        should_move = f"best.pull > staying AND xxhash64(node, {iteration}) > 0"
        membership = move_scores.selectExpr(
            "node", "degree", f"IF({should_move}, best.target, community) AS community"
        )
        membership = replace_materialized(move_scores, membership, "members")
    release(move_scores)
    return best_membership


def _score_node_moves(
    directed_edges: DataFrame,
    skewed_keys: SkewedKeys,
    volume: int,
    membership: DataFrame,
) -> DataFrame:
    """Score each node's current community (`staying`) and its `best` candidate community.

    The score (`pull`) is the node's edge count into a community minus the count expected by chance.
    """
    neighbour_labels = membership.selectExpr("node AS neighbour", "community AS target")
    weights = (
        salted_join(directed_edges, neighbour_labels, ["neighbour"], heavy=skewed_keys)
        .select("node", "target", "weight")
        .union(membership.selectExpr("node", "community", "0"))
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    sizes = membership.groupBy(F.col("community").alias("target")).agg(
        F.sum("degree").alias("size")
    )
    weights = salted_join(
        weights, sizes, ["target"], heavy=find_skewed_keys(membership, ["community"])
    )
    score = F.expr(
        f"weight - degree * ((size - IF(target = community, degree, 0)) / {volume})"
    )
    return (
        salted_join(weights, membership, ["node"], heavy=skewed_keys)
        .withColumn("pull", score)
        .groupBy("node", "degree", "community")
        .agg(
            F.expr("max(IF(target = community, pull, NULL)) AS staying"),
            F.max(F.struct("pull", "target")).alias("best"),
        )
    )


def _remap_ids(
    df: DataFrame, id_col: str, merges: DataFrame, skewed_keys: SkewedKeys | None = None
) -> DataFrame:
    """Replace each id in `id_col` with its target in `merges`."""
    targets = merges.select("node", "target").toDF(id_col, "_target")
    joined = salted_join(df, targets, [id_col], heavy=skewed_keys)
    return joined.withColumn(id_col, F.col("_target")).drop("_target")
