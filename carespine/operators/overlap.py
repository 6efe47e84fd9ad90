"""Find pairs of sets that share at least two members, avoiding join explosion on frequent members.

Members are ranked by frequency, the number of sets that contain them. Of two shared members, the
lower-ranked one cannot be the top member of either set. Each set can therefore exclude its top
member from candidate generation without missing a pair (the prefix filter of Chaudhuri, Ganti and
Kaushik, 2006). A very frequent member ranks top in nearly all its sets and so generates almost no
candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespine.operators.joins import salted_join, tiled_join
from carespine.operators.skew import find_skewed_values
from carespine.runtime.scratch import materialize
from carespine.runtime.settings import DIRECT_BLOCK_NAMES


def overlapping_sets(memberships: DataFrame) -> DataFrame:
    """Return pairs `set_a` < `set_b` with `shared_count` > 1, given distinct (set, member) rows."""
    memberships = memberships.toDF("set", "member")
    skewed_keys = find_skewed_values(
        memberships.select("set"), memberships.select("member")
    )
    frequencies = (
        memberships.groupBy("member")
        .agg(F.count("*").alias("reach"))
        .filter("reach > 1")
    )
    shared = materialize(
        salted_join(memberships, frequencies, ["member"], heavy=skewed_keys),
        "memberships",
    )
    top_members = shared.groupBy("set").agg(
        F.max(F.struct("reach", "member")).alias("top")
    )
    prefixes = salted_join(shared, top_members, ["set"], heavy=skewed_keys).filter(
        "member <> top.member"
    )
    prefixes = materialize(prefixes.select("member", "set", "top"), "set-prefixes")

    prefix_matches = tiled_join(
        prefixes.toDF("member", "set_a", "top_a"),
        prefixes.toDF("member", "set_b", "top_b"),
        ["member"],
        DIRECT_BLOCK_NAMES.get(memberships.sparkSession),
        F.col("set_a") < F.col("set_b"),
    )

    # Of the two top members, only the lower-ranked one can also be in the other set.
    candidates = (
        prefix_matches.groupBy("set_a", "set_b", "top_a", "top_b")
        .count()
        .selectExpr(
            "set_a",
            "set_b",
            "count",
            "least(top_a, top_b).member AS member",
            "IF(top_a < top_b, set_b, set_a) AS set",
        )
    )
    return (
        salted_join(
            materialize(candidates, "set-pairs"), shared, ["set", "member"], "left"
        )
        .selectExpr("set_a", "set_b", "count + int(reach IS NOT NULL) AS shared_count")
        .filter("shared_count > 1")
    )
