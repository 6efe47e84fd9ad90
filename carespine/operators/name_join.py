"""Exact similarity join of two sets of name keys within blocks.

Finds every pair that reaches the threshold while scoring few others:

1. Generate candidates. If the left side of a block is small, all its names are candidates, which
   bounds the comparisons per right name. In an oversized block, names are joined on a segment that
   any similar pair must share (the partition filter of Pass-Join; Li, Deng, Wang and Feng, 2011).
2. Filter. In the join predicate, character count signatures prune nearly all candidates using two
   bit counts.
3. Verify. Compute the exact distance for the remaining pairs, most of which are true matches.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.functions.similarity import (
    indel_distance,
    char_count_signature,
    similarity_score,
    whole_score,
)
from carespine.operators.joins import salted_join, tiled_join
from carespine.operators.skew import SkewedKeys, find_skewed_keys
from carespine.runtime.scratch import materialize
from carespine.runtime.settings import DIRECT_BLOCK_NAMES
from carespine.runtime.threads import run_in_parallel

# Names are indexed by length alone where segmenting is ineffective: below this threshold, segments
# are so short that nearly all names share one, and the probe count is cubic in the name length.
MIN_SEGMENT_INDEX_THRESHOLD = 84
MAX_SEGMENTED_NAME_LENGTH = 80


class PreparedLeftNames(NamedTuple):
    """The materialized left side with name statistics, and its oversized blocks, if any."""

    names: DataFrame
    columns: list[str]
    crowded: DataFrame | None


class PreparedRightNames(NamedTuple):
    """The materialized right side with name statistics, and its skewed blocking keys."""

    names: DataFrame
    columns: list[str]
    heavy: SkewedKeys


def prepare_left(left: DataFrame, block_cols: Sequence[str]) -> PreparedLeftNames:
    """Prepare the left side of `join_similar_names` for reuse with any number of right sides."""
    names = materialize(_with_name_stats(left, "left", block_cols), "left-names")
    max_block_size = DIRECT_BLOCK_NAMES.get(left.sparkSession)
    oversized_blocks = (
        names.groupBy(*block_cols)
        .count()
        .filter(F.col("count") > max_block_size)
        .select(*block_cols)
    )
    materialized_blocks = (
        None
        if oversized_blocks.isEmpty()
        else materialize(oversized_blocks, "crowded-blocks")
    )
    return PreparedLeftNames(
        names.filter("left_length > 0"), left.columns, materialized_blocks
    )


def prepare_right(right: DataFrame, block_cols: Sequence[str]) -> PreparedRightNames:
    """Prepare the right side of `join_similar_names`."""
    names = materialize(_with_name_stats(right, "right", block_cols), "right-names")
    return PreparedRightNames(
        names.filter("right_length > 0"),
        right.columns,
        find_skewed_keys(names, block_cols),
    )


def join_similar_names(
    left: DataFrame | PreparedLeftNames,
    right: DataFrame | PreparedRightNames,
    block_cols: Sequence[str],
    threshold: float,
    condition: Column | None = None,
) -> DataFrame:
    """Return the pairs of names that share a block and score at least `threshold`.

    `left` has one row per block and `left_key`, `right` one per block and `right_key`; pass the
    smaller table as `left`. Empty keys and null blocks never match. The result has the columns
    of both sides, `match_score`, and `whole_score` (the highest integer threshold reached).
    `condition` is an extra predicate that filters pairs before scoring.
    """
    if not 0 <= threshold <= 100:
        raise ValueError(f"threshold must lie between 0 and 100, not {threshold}")
    columns = list(dict.fromkeys([*left.columns, *right.columns]))
    prepared_sides = run_in_parallel(
        (right.names if isinstance(right, PreparedRightNames) else right).sparkSession,
        lambda: (
            left
            if isinstance(left, PreparedLeftNames)
            else prepare_left(left, block_cols)
        ),
        lambda: (
            right
            if isinstance(right, PreparedRightNames)
            else prepare_right(right, block_cols)
        ),
    )
    distance = F.col("_distance")
    total_length = F.col("left_length") + F.col("right_length")
    return (
        _generate_candidate_pairs(
            *prepared_sides, list(block_cols), math.floor(threshold), condition
        )
        .withColumn("_distance", indel_distance("left_key", "right_key"))
        .filter(100 * (total_length - distance) >= threshold * total_length)
        .select(
            *columns,
            similarity_score(distance, total_length).alias("match_score"),
            whole_score(distance, total_length).alias("whole_score"),
        )
    )


def _with_name_stats(
    names: DataFrame, side: str, block_cols: Sequence[str]
) -> DataFrame:
    """Drop rows with a null blocking key, and add name lengths and character count signatures."""
    key = f"{side}_key"
    with_signature = names.dropna(subset=list(block_cols)).withColumn(
        "tally", char_count_signature(key)
    )
    return with_signature.select(
        *names.columns,
        F.length(key).alias(f"{side}_length"),
        F.col("tally.low").alias(f"{side}_tally_low"),
        F.col("tally.high").alias(f"{side}_tally_high"),
    )


def _generate_candidate_pairs(
    left: PreparedLeftNames,
    right: PreparedRightNames,
    block_cols: list[str],
    threshold: int,
    condition: Column | None,
) -> DataFrame:
    """Return the distinct pairs that may reach the threshold."""
    predicate = _may_reach_threshold(threshold)
    right_names = right.names
    skewed_keys = right.heavy
    if condition is not None:
        predicate &= condition
    if threshold == 0 or left.crowded is None:
        return salted_join(
            right_names, left.names, block_cols, condition=predicate, heavy=skewed_keys
        )

    small_block_names = left.names.join(left.crowded, block_cols, "left_anti")
    direct_pairs = salted_join(
        right_names,
        small_block_names,
        block_cols,
        condition=predicate,
        heavy=skewed_keys,
    )

    segments = _build_index_segments(
        right_names.join(left.crowded, block_cols, "left_semi"), threshold
    )
    probes = _build_probe_segments(
        left.names.join(left.crowded, block_cols, "left_semi"), threshold
    )
    rows_per_tile = DIRECT_BLOCK_NAMES.get(right_names.sparkSession)
    indexed_pairs = tiled_join(
        segments, probes, [*block_cols, "piece"], rows_per_tile, predicate
    ).drop("piece")
    return direct_pairs.unionByName(
        indexed_pairs.distinct()
        if threshold >= MIN_SEGMENT_INDEX_THRESHOLD
        else indexed_pairs
    )


def _may_reach_threshold(threshold: int) -> Column:
    """Build a predicate that rejects only pairs whose signatures or lengths rule out a match."""
    scaled_max_edits = f"{100 - threshold} * (left_length + right_length)"
    signature_distance = (
        "bit_count(left_tally_low ^ right_tally_low) + "
        "bit_count(left_tally_high ^ right_tally_high)"
    )
    return F.expr(
        f"100 * ({signature_distance}) <= {scaled_max_edits} AND 100 * abs(left_length - right_length) <= {scaled_max_edits}"
    )


def _build_index_segments(right: DataFrame, threshold: int) -> DataFrame:
    """Split each name into k + 1 segments, where k is the maximum edit distance to any match."""
    last_index = f"IF({_is_segmented(threshold)}, {_segment_count(threshold)} - 1, 0)"
    return (
        right.selectExpr("*", "bigint(right_length) AS _length", "0 AS _shift")
        .selectExpr("*", f"explode(sequence(0L, {last_index})) AS _number")
        .select(*right.columns, _hash_segment("right_key", threshold))
    )


def _build_probe_segments(left: DataFrame, threshold: int) -> DataFrame:
    """Generate the segments that a name could share with a match of each possible length.

    For a pair within the maximum edit distance, there is always an index i such that segment i is
    unchanged and exactly i edits precede it. Those edits shift it by their insertions minus their
    deletions, and the edits after it must cover the remaining difference in length.
    """
    min_length = (
        f"(left_length * {threshold} + {199 - threshold}) div {200 - threshold}"
    )
    max_length = f"left_length * {200 - threshold} div {threshold}"
    max_edits = f"(left_length + _length) * {100 - threshold} div 100"
    is_segmented = _is_segmented(threshold)
    return (
        left.selectExpr(
            "*", f"explode(sequence({min_length}, {max_length})) AS _length"
        )
        .selectExpr(
            "*", f"explode(sequence(0L, IF({is_segmented}, {max_edits}, 0))) AS _number"
        )
        .selectExpr("*", "explode(sequence(-_number, _number, 2)) AS _shift")
        .filter(
            f"NOT {is_segmented} OR abs(left_length - _length - _shift) <= {max_edits} - _number"
        )
        .select(*left.columns, _hash_segment("left_key", threshold))
    )


def _is_segmented(threshold: int) -> str:
    return f"(_length <= {MAX_SEGMENTED_NAME_LENGTH if threshold >= MIN_SEGMENT_INDEX_THRESHOLD else 0})"


def _segment_count(threshold: int) -> str:
    return f"(2 * _length * {100 - threshold} div {threshold} + 1)"


def _hash_segment(key: str, threshold: int) -> Column:
    """Hash segment `_number` of a name of length `_length`, read from `key` offset by `_shift`."""
    num_segments = _segment_count(threshold)
    start = f"(_length * _number div {num_segments})"
    end = f"(_length * (_number + 1) div {num_segments})"
    segment = f"substring({key}, int({start} + _shift + 1), int({end} - {start}))"
    return F.expr(
        f"xxhash64(_length, _number, IF({_is_segmented(threshold)}, {segment}, '')) AS piece"
    )
