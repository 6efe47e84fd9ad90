"""Detect skewed keys that have too many rows for one task, so that operators can split them.

Skew detection only affects partitioning, never which rows an operator returns.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.runtime.settings import ROWS_PER_GROUP, SHUFFLE_PARTITIONS

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_SKEWED_KEYS = 1_000

# Rows are first counted in this many hash buckets. Exact per-key counts are computed only for
# buckets that are much larger than average.
HASH_BUCKETS = 4_096
SKEWED_BUCKET_FACTOR = 2


@dataclass(frozen=True)
class SkewedKeys:
    """The hashes of a table's skewed keys, and the number of partitions to split each key into."""

    hashes: tuple[int, ...] = ()
    parts: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contains(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows whose `keys` columns hold a skewed key."""
        columns = ", ".join(f"`{key}`" for key in keys)
        hashes = ", ".join(f"{value}L" for value in self.hashes)
        return F.expr(f"xxhash64({columns}) IN ({hashes})" if self else "false")


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Find the keys that have both a high row count and a significant fraction of the table.

    Without skew, this costs one scan of the key columns and a negligible shuffle. If the cost per
    key is superlinear in its row count, smaller keys matter too: see `joins.tiled_join`.
    """
    spark = df.sparkSession
    max_rows = ROWS_PER_GROUP.get(spark)
    bucket = F.pmod(F.xxhash64(*keys), HASH_BUCKETS)
    bucket_counts = df.groupBy(bucket.alias("bucket")).count().toArrow().to_pydict()
    threshold = max(
        max_rows, SKEWED_BUCKET_FACTOR * sum(bucket_counts["count"]) / HASH_BUCKETS
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, count in zip(*bucket_counts.values())
        if count > threshold
    ]
    if not skewed_buckets:
        return SkewedKeys()
    key_counts = (
        df.filter(bucket.isin(skewed_buckets))
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    return find_skewed_keys_from_counts(key_counts, keys, "_rows")


def find_skewed_keys_from_counts(
    key_counts: DataFrame, keys: Sequence[str], count_col: str
) -> SkewedKeys:
    """Find skewed keys from the precomputed per-key row counts in `count_col`."""
    spark = key_counts.sparkSession
    max_rows = ROWS_PER_GROUP.get(spark)
    top_keys = (
        key_counts.select(
            F.xxhash64(*keys).alias("key_hash"), F.col(count_col).alias("size")
        )
        .filter(F.col("size") > max_rows)
        .orderBy(F.desc("size"), "key_hash")
        .take(MAX_SKEWED_KEYS)
    )
    if not top_keys:
        return SkewedKeys()
    num_partitions = min(
        math.ceil(top_keys[0].size / max_rows), SHUFFLE_PARTITIONS.get(spark)
    )
    return SkewedKeys(tuple(row.key_hash for row in top_keys), num_partitions)


def find_skewed_values(*dfs: DataFrame) -> SkewedKeys:
    """Find skewed keys across several single-column DataFrames of the same type in one pass."""
    return find_skewed_keys(reduce(DataFrame.union, dfs).toDF("key"), ["key"])
