"""Skew-tolerant row numbers and lag/lead values per key.

A window function sorts all rows of a key in a single task. Here, skewed keys are range-partitioned
into slices and each slice is windowed independently. One summary row per slice then propagates row
offsets and values across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespine.operators.partitioning import SLICE_COLUMN, assign_range_slices
from carespine.operators.skew import SkewedKeys, find_skewed_keys


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column | None = None,
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Add a 1-based `position` per key, and the lag (`previous`) and lead (`following`) of `value`.

    `order_by` must not have ties within a key. Null keys form a group like any other.
    """
    if skewed_keys is None:
        skewed_keys = find_skewed_keys(df, keys)
    with_value = df.withColumn("_value", F.lit(True) if value is None else value)
    is_skewed = skewed_keys.contains(keys)
    sequenced = _apply_window(with_value.filter(~is_skewed), keys, order_by)
    if skewed_keys:
        sequenced = sequenced.unionByName(
            _apply_window_in_slices(with_value.filter(is_skewed), keys, order_by)
        )
    sequence_cols = (
        ["position"] if value is None else ["position", "previous", "following"]
    )
    return sequenced.select(*df.columns, *sequence_cols)


def _apply_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.select(
        "*",
        F.row_number().over(window).cast("long").alias("position"),
        F.lag("_value").over(window).alias("previous"),
        F.lead("_value").over(window).alias("following"),
    )


def _apply_window_in_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    sliced = assign_range_slices(df, keys, order_by).withColumn("_key", F.struct(*keys))
    windowed = _apply_window(sliced, ["_key", SLICE_COLUMN], order_by)

    cross_slice_window = Window.partitionBy("_key").orderBy(SLICE_COLUMN)
    slice_summaries = windowed.groupBy("_key", SLICE_COLUMN).agg(
        F.count("*").alias("_size"),
        (F.sum(F.count("*")).over(cross_slice_window) - F.count("*")).alias("_offset"),
        F.lag(F.max_by("_value", "position")).over(cross_slice_window).alias("_before"),
        F.lead(F.min_by("_value", "position")).over(cross_slice_window).alias("_after"),
    )

    # Slices are ranges of (key, order_by), so at most (skewed keys + slices) rows are broadcast.
    position = F.col("position")
    is_first = position == 1
    is_last = position == F.col("_size")
    return windowed.join(F.broadcast(slice_summaries), ["_key", SLICE_COLUMN]).select(
        *df.columns,
        (position + F.col("_offset")).alias("position"),
        F.when(is_first, F.col("_before"))
        .otherwise(F.col("previous"))
        .alias("previous"),
        F.when(is_last, F.col("_after"))
        .otherwise(F.col("following"))
        .alias("following"),
    )
