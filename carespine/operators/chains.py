"""Resolve pointer chains to their terminal nodes by pointer jumping.

Each iteration joins every unfinished path to the path starting at its current target, doubling
its length. A chain of n hops takes about log2(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespine.operators.joins import salted_join
from carespine.runtime.scratch import materialize, replace_materialized


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Return the terminal node (`end`) and `hops` per `node`, given one (node, target) row each.

    Both are null for a node that is on a cycle or leads into one.
    """
    return _run_pointer_jumping(pointers, find_loop_heads=False).selectExpr(
        "node", "IF(finished, target, NULL) AS end", "IF(finished, hops, NULL) AS hops"
    )


def find_roots_breaking_cycles(pointers: DataFrame) -> DataFrame:
    """Like `follow_pointers`, but make each cycle's lowest node a root by dropping its row."""
    pointers = pointers.toDF("node", "target")
    paths = _run_pointer_jumping(pointers, find_loop_heads=True)
    resolved = paths.filter("finished").selectExpr("node", "target AS end", "hops")
    unresolved = paths.filter("NOT finished AND lowest <> node")
    if unresolved.isEmpty():
        return resolved
    return resolved.union(
        follow_pointers(pointers.join(unresolved, "node", "left_semi"))
    )


def _run_pointer_jumping(pointers: DataFrame, find_loop_heads: bool) -> DataFrame:
    """Double the length of all unfinished paths until convergence.

    If any unfinished path can terminate, the one closest to its end does so in the next iteration.
    So once an iteration finishes no path, the rest are on or lead into cycles. If no path reached a
    lower node either, `lowest` is final, and equals `node` only for the lowest node of a cycle.
    """
    paths = pointers.toDF("node", "target").selectExpr(
        "*", "1L AS hops", "target AS lowest", "false AS finished", "false AS news"
    )
    paths = materialize(paths, "walks")
    is_finished = F.coalesce("ahead.finished", F.lit(True))
    found_lower_node = F.lit(find_loop_heads) & (
        F.col("ahead.lowest") < F.col("lowest")
    )
    while True:
        next_paths = paths.selectExpr("node AS target", "struct(*) AS ahead")
        doubled = salted_join(
            paths.filter("NOT finished"), next_paths, ["target"], "left"
        ).select(
            "node",
            F.coalesce("ahead.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
            F.least("lowest", "ahead.lowest").alias("lowest"),
            is_finished.alias("finished"),
            (is_finished | found_lower_node).alias("news"),
        )
        finished = paths.filter("finished").withColumn("news", F.lit(False))
        paths = replace_materialized(
            paths, doubled.unionByName(finished).hint("rebalance"), "walks"
        )
        if paths.filter("news").isEmpty():
            return paths
