"""PageRank for undirected graphs, with a guaranteed relative error bound.

Two optimizations reduce the iteration cost. A leaf's rank is determined by its only neighbour, so
leaves are collapsed into that neighbour and only the remaining core is iterated. Also, the iteration
matrix of an undirected graph has a real spectrum, so Chebyshev's semi-iterative method applies
(Golub and Varga, 1961) and needs less than a third as many steps as power iteration.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespine.operators.edges import symmetrize_edges, compute_degrees
from carespine.operators.joins import salted_join
from carespine.operators.skew import SkewedKeys, find_skewed_keys
from carespine.runtime.scratch import materialize, materialize_all, replace_materialized

MAX_STEPS_PER_CHECKPOINT = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return the `degree` and `rank` of each `node` in an undirected graph.

    `edges` must have no duplicates or self-loops. Every rank is within a relative error of
    `tolerance` of the exact solution, whose ranks sum to 1.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    arcs = symmetrize_edges(edges)
    nodes = materialize(compute_degrees(edges), "degrees")
    skewed_keys = find_skewed_keys(arcs, ["node"])
    arcs = salted_join(arcs, nodes, ["node"], heavy=skewed_keys)
    arcs = salted_join(
        arcs, nodes.toDF("neighbour", "reach"), ["neighbour"], heavy=skewed_keys
    )
    arcs = materialize(arcs, "arcs")

    # Ranks are computed with a mean of 1 and normalized by the node count at the end.
    core_ranks = _compute_core_ranks(
        arcs.filter("degree > 1"), skewed_keys, damping, tolerance
    )
    contributions = core_ranks.selectExpr("node AS neighbour", "rank / degree AS share")
    leaves = salted_join(
        arcs.filter("degree = 1"),
        contributions,
        ["neighbour"],
        "left",
        heavy=skewed_keys,
    )
    # Two leaves connected only to each other keep the mean rank.
    leaf_rank = 1 - damping + damping * F.coalesce("share", F.lit(1.0))
    ranks = core_ranks.union(leaves.select("node", "degree", leaf_rank))
    return ranks.withColumn("rank", F.col("rank") / nodes.count())


def _compute_core_ranks(
    arcs: DataFrame, skewed_keys: SkewedKeys, damping: float, tolerance: float
) -> DataFrame:
    """Compute ranks for the source nodes of `arcs`; `reach` is the destination node's degree."""
    state = arcs.groupBy("node", "degree").agg(
        F.count_if(F.col("reach") == 1).alias("leaves")
    )
    # Self-loops carry each node's state through the same shuffle as its incoming contributions.
    core_arcs = (
        arcs.filter("reach > 1")
        .select("node", "neighbour")
        .union(state.select("node", "node"))
    )
    state = state.selectExpr("*", "1D AS guess", "0D AS earlier", "0 AS step")
    core_arcs, state = materialize_all(arcs=core_arcs, ranks=state)
    # The explicit null filter gives every step an identical scan of the arcs, so one shuffle is reused.
    core_arcs = core_arcs.filter("neighbour IS NOT NULL")
    remaining_steps = MAX_STEPS_PER_CHECKPOINT
    while remaining_steps > 0:
        checkpoint = state
        for _ in range(min(remaining_steps, MAX_STEPS_PER_CHECKPOINT)):
            messages = salted_join(
                core_arcs, state.drop("rank").hint("merge"), ["node"], heavy=skewed_keys
            )
            state = _compute_next_state(messages, damping)
        state = replace_materialized(checkpoint, state, "ranks")
        remaining_steps = _estimate_remaining_steps(state, damping, tolerance)
    return state.select("node", "degree", "rank")


def _compute_next_state(messages: DataFrame, damping: float) -> DataFrame:
    """Apply the PageRank update to `guess` to get `rank`, and extrapolate the next estimate."""
    state_aggs = [
        F.expr(f"max(IF(node = neighbour, {column}, NULL)) AS {column}")
        for column in ("degree", "leaves", "guess", "earlier", "step")
    ]
    inflow = F.expr("sum(IF(node = neighbour, 0, guess / degree)) AS inflow")
    leaf_contribution = f"leaves * ({1 - damping}D + {damping}D * guess / degree)"
    rank = f"{1 - damping}D + {damping}D * (inflow + {leaf_contribution})"
    # Computing the weight from a column, not a literal, lets all steps share their generated code.
    rate = _convergence_rate(damping)
    weight = f"IF(step = 0, 1, {2 / damping}D * cosh(step * {rate}D) / cosh((step + 1) * {rate}D))"
    return (
        messages.groupBy("neighbour")
        .agg(inflow, *state_aggs)
        .selectExpr(
            "neighbour AS node",
            "degree",
            "leaves",
            f"{rank} AS rank",
            f"earlier + {weight} * ({rank} - earlier) AS guess",
            "guess AS earlier",
            "step + 1 AS step",
        )
    )


def _estimate_remaining_steps(
    state: DataFrame, damping: float, tolerance: float
) -> int:
    """Estimate the steps left to converge; return 0 if the ranks are provably within tolerance.

    In terms of rank per degree, the update averages over neighbours, so it contracts the maximum
    error by a factor of `damping`. The maximum change in the last update therefore bounds the error
    of every node.
    """
    max_delta, min_rank_per_degree = state.selectExpr(
        "max(abs(rank - earlier) / degree)", "min(rank / degree)"
    ).first()
    if not max_delta:
        return 0
    if min_rank_per_degree <= 0:
        return MAX_STEPS_PER_CHECKPOINT
    error_bound = max_delta * damping / (1 - damping)
    allowed_error = min_rank_per_degree * tolerance / (1 + tolerance)
    return max(
        0, math.ceil(math.log(error_bound / allowed_error) / _convergence_rate(damping))
    )


def _convergence_rate(damping: float) -> float:
    """Return the natural logarithm of the error reduction factor per Chebyshev step."""
    return math.acosh(1 / damping)
