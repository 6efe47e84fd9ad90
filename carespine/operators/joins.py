"""Equi-joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.operators.skew import SkewedKeys, find_skewed_keys
from carespine.runtime.scratch import materialize

# At a few dozen bytes per row, this keeps a broadcast under about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def salted_join(
    skewed_df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    heavy: SkewedKeys | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Equi-join two tables, salting each skewed key of `skewed_df` across several tasks.

    Rows of `other` are replicated for skewed keys only. The salt is a hash of the row, so
    partitioning is deterministic across task retries. Exact duplicates therefore share a salt:
    deduplicate first, or set `from_files` to salt by row position instead. That requires
    `skewed_df` to be read from files with no intervening shuffle, so that positions are stable.

    `how` is inner, left, left_semi or left_anti, and `condition` is an extra join predicate. Skew
    detection scans `skewed_df`; if it is expensive to compute, pass the skewed keys of its source
    table as `heavy`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat unmatched rows of the replicated side"
        )
    if heavy is None:
        heavy = find_skewed_keys(skewed_df, on)
    if not heavy:
        return _join(skewed_df, other, on, how, condition)
    num_salts = F.when(heavy.contains(on), heavy.parts).otherwise(1).cast("long")
    hashable_cols = [
        column for column, dtype in skewed_df.dtypes if "map<" not in dtype
    ]
    salt = F.xxhash64(
        *([F.monotonically_increasing_id()] if from_files else hashable_cols)
    )
    skewed_df = skewed_df.withColumn("_salt", F.pmod(salt, num_salts))
    other = other.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _join(skewed_df, other, [*on, "_salt"], how, condition)


def tiled_join(
    split: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    rows_per_tile: int,
    condition: Column,
) -> DataFrame:
    """Inner equi-join two tables when a key's cost is the product of its row counts on both sides.

    Every key with more than `rows_per_tile` distinct rows in `split` is partitioned into tiles of
    that size, and its rows in `other` are replicated to each tile. There is no limit on the number
    of such keys.
    """
    tile_counts = split.groupBy(*on).agg(
        F.ceil(F.count("*") / rows_per_tile).alias("_tiles")
    )
    oversized_keys = materialize(tile_counts.filter("_tiles > 1"), "crowded-keys")
    num_tiles = F.coalesce("_tiles", F.lit(1))
    split = lookup_join(split, oversized_keys, on, "left").select(
        *split.columns, F.pmod(F.xxhash64(*split.columns), num_tiles).alias("_salt")
    )
    other = lookup_join(other, oversized_keys, on, "left").select(
        *other.columns, F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("_salt")
    )
    # The planner's size estimate ignores explode, so force a sort-merge join to prevent a broadcast.
    return _join(split, other.hint("merge"), [*on, "_salt"], "inner", condition)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup table that has one row per key.

    Broadcasts the lookup table if its row count is small enough, which avoids shuffling `rows`.
    Otherwise falls back to `salted_join`.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return _join(rows, F.broadcast(lookup), on, how, None)
    return salted_join(rows, lookup, on, how)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    keep_unmatched: bool = False,
    heavy_left: SkewedKeys | None = None,
    heavy_right: SkewedKeys | None = None,
) -> DataFrame:
    """Equi-join two tables that may both be skewed, salting each key on its skewed side.

    Performs an inner join, or a left join if `keep_unmatched` is set.
    """
    if heavy_right is None:
        heavy_right = find_skewed_keys(right, on)
    is_right_skewed = heavy_right.contains(on)
    how = "left" if keep_unmatched else "inner"
    joined = salted_join(
        left.filter(~is_right_skewed),
        right.filter(~is_right_skewed),
        on,
        how,
        heavy=heavy_left,
    )
    if not heavy_right:
        return joined
    left = left.filter(is_right_skewed)
    right = right.filter(is_right_skewed)
    joined = joined.unionByName(salted_join(right, left, on, heavy=heavy_right))
    if not keep_unmatched:
        return joined
    unmatched = salted_join(
        left, right.select(*on).distinct(), on, "left_anti", heavy=heavy_left
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most `MAX_BROADCAST_ROWS` rows."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    right_aliases = {key: f"_other_{key}" for key in keys}
    predicates = [F.col(key) == F.col(alias) for key, alias in right_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(right.withColumnsRenamed(right_aliases), predicates, how)
    return joined.drop("_salt", *right_aliases.values())
