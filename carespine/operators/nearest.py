"""Nearest-neighbour name search within blocks, for scores too low to use an index.

At low scores, unrelated names score nearly as well as the best match and share the same short
segments. Each block's distinct names are therefore partitioned into tiles of bounded size and
distributed across the cluster. Within a tile, character counts prune most pairs before scoring, and
only each name's top matches are emitted, so the cross product is never expanded into rows.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.functions.indel import pruned_distance_matrix
from carespine.functions.similarity import similarity_score, whole_score
from carespine.operators.dedup import top_n_per_key
from carespine.operators.joins import salted_join
from carespine.runtime.scratch import materialize
from carespine.runtime.settings import DIRECT_BLOCK_NAMES, SHUFFLE_PARTITIONS

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_names(
    left: DataFrame,
    right: DataFrame,
    block_cols: Sequence[str],
    top_n: int = 1,
    min_score: int = 0,
) -> DataFrame:
    """Return each left name's `top_n` best matches in its block that score at least `min_score`.

    `left` has one row per block and `left_key`; `right` has one per block and `right_key`, with a
    string `right_id`. The result has `block_cols`, `left_key`, `right_id`, any additional columns
    of `right`, `match_score`, `whole_score` and the rank in `place`. Ties are broken by lowest id,
    and empty keys are ignored. Both inputs are read more than once.
    """
    spark = left.sparkSession
    left, right = left.filter("left_key <> ''"), right.filter("right_key <> ''")
    num_tiles = F.ceil(F.count("*") / DIRECT_BLOCK_NAMES.get(spark))
    left_tile_counts = left.groupBy(*block_cols).agg(num_tiles.alias("left_tiles"))
    right_tile_counts = right.groupBy(*block_cols).agg(num_tiles.alias("right_tiles"))
    tile_grid = materialize(
        left_tile_counts.join(right_tile_counts, list(block_cols)), "tile-grid"
    )
    tile_cols = [*block_cols, "left_tile", "right_tile"]

    def partition_by_tile(names: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            salted_join(names, tile_grid, block_cols)
            .withColumn(
                f"{side}_tile", F.pmod(F.xxhash64(f"{side}_key"), f"{side}_tiles")
            )
            .withColumn(
                f"{other_side}_tile", _explode_range(F.col(f"{other_side}_tiles"))
            )
            .drop("left_tiles", "right_tiles")
            .repartition(SHUFFLE_PARTITIONS.get(spark), *tile_cols)
        )

    left_cols = [*block_cols, "left_key"]
    right_cols = [
        column for column in right.columns if column not in (*block_cols, "right_key")
    ]

    def find_tile_matches(left_tile: pa.Table, right_tile: pa.Table) -> pa.Table:
        right_tile = right_tile.sort_by("right_id")
        top_pairs = _find_top_pairs(
            left_tile["left_key"], right_tile["right_key"], top_n, min_score
        )
        sides = left_tile.select(left_cols).take(top_pairs[0]), right_tile.select(
            right_cols
        ).take(top_pairs[1])
        columns = [*sides[0].columns, *sides[1].columns, *top_pairs[2:]]
        return pa.table(columns, names=[*left_cols, *right_cols, "distance", "length"])

    fields = left.select(left_cols).dtypes + right.select(right_cols).dtypes
    schema = "".join(f"`{column}` {dtype}, " for column, dtype in fields)
    tile_matches = (
        partition_by_tile(left, "left", "right")
        .groupBy(*tile_cols)
        .cogroup(partition_by_tile(right, "right", "left").groupBy(*tile_cols))
        .applyInArrow(find_tile_matches, f"{schema} distance long, length long")
    )
    distance = F.col("distance")
    total_length = F.col("length")
    scored = tile_matches.select(
        *left_cols,
        *right_cols,
        similarity_score(distance, total_length).alias("match_score"),
        whole_score(distance, total_length).alias("whole_score"),
    )
    return top_n_per_key(
        scored, left_cols, [F.desc("match_score"), "right_id"], top_n, "place"
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _find_top_pairs(
    left_keys: pa.ChunkedArray, right_keys: pa.ChunkedArray, top_n: int, min_score: int
) -> np.ndarray:
    """Return the left index, right index, distance and total length of a tile's top matches.

    Either side may be empty.
    """
    if not len(left_keys) or not len(right_keys):
        return np.empty((4, 0), np.int64)
    distances = pruned_distance_matrix(
        left_keys.to_numpy(), right_keys.to_numpy(), top_n, min_score
    )
    lengths = (
        pc.utf8_length(left_keys).to_numpy()[:, None]
        + pc.utf8_length(right_keys).to_numpy()
    )
    meets_min_score = (distances >= 0) & (
        100 * distances <= (100 - min_score) * lengths
    )
    normalized_distances = np.where(meets_min_score, distances / lengths, np.inf)
    top_pairs = []
    for _ in range(top_n):
        row_indices = np.flatnonzero(normalized_distances.min(axis=1) < np.inf)
        best_idx = row_indices, normalized_distances.argmin(axis=1)[row_indices]
        top_pairs.append(
            np.array([*best_idx, distances[best_idx], lengths[best_idx]], np.int64)
        )
        normalized_distances[best_idx] = np.inf
    return np.hstack(top_pairs)
