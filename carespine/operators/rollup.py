"""Aggregate rows by key into ordered, delimited lists and distinct counts.

Each list is a single string, but its input rows need not be processed in a single task. Rows of a
skewed key are sorted and concatenated per range slice, and only the partial strings are merged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.operators.joins import salted_join
from carespine.operators.partitioning import SLICE_COLUMN, assign_range_slices
from carespine.operators.skew import find_skewed_keys

SEPARATOR = "; "


@dataclass(frozen=True)
class OrderedList:
    """All non-null values of `value`, including duplicates, sorted on `by` and then `value`."""

    name: str
    value: str
    by: str

    def aggregate(self) -> Column:
        entries = F.sort_array(
            F.collect_list(F.struct(self.by, F.col(self.value).alias("_text")))
        )
        return F.array_join(entries["_text"], SEPARATOR).alias(self.name)

    def in_stages(self, df: DataFrame, key: str) -> DataFrame:
        # Range partitioning cannot split identical entries, so pre-aggregate them by count.
        sort_cols = [F.col(self.by).alias("_by"), F.col(self.value).alias("_value")]
        repeats = F.repeat(
            F.concat(F.lit(SEPARATOR), "_value"), (F.count("*") - 1).cast("int")
        )
        runs = df.select(key, *sort_cols).groupBy(key, "_by", "_value")
        runs = runs.agg(
            F.struct("_by", "_value").alias("_place"),
            F.concat("_value", repeats).alias("_run"),
        )
        return _collect_list_in_slices(
            OrderedList(self.name, "_run", "_place"), runs, key, "_place"
        )


@dataclass(frozen=True)
class DistinctList:
    """The distinct non-null values of `value`, sorted."""

    name: str
    value: str

    def aggregate(self) -> Column:
        return F.array_join(F.sort_array(F.collect_set(self.value)), SEPARATOR).alias(
            self.name
        )

    def in_stages(self, df: DataFrame, key: str) -> DataFrame:
        return _collect_list_in_slices(
            self, df.select(key, self.value).distinct(), key, self.value
        )


@dataclass(frozen=True)
class DistinctCount:
    """The number of distinct non-null values of `value`."""

    name: str
    value: str

    def aggregate(self) -> Column:
        return F.size(F.collect_set(self.value)).cast("long").alias(self.name)

    def in_stages(self, df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.count_distinct(self.value).alias(self.name))


Measure = OrderedList | DistinctList | DistinctCount


def roll_up(df: DataFrame, key: str, measures: Sequence[Measure]) -> DataFrame:
    """Aggregate to one row per non-null key, with a column for each measure."""
    df = df.filter(F.col(key).isNotNull())
    skewed_keys = find_skewed_keys(df, [key])
    is_skewed = skewed_keys.contains([key])
    unskewed_rollup = (
        df.filter(~is_skewed)
        .groupBy(key)
        .agg(*[measure.aggregate() for measure in measures])
    )
    if not skewed_keys:
        return unskewed_rollup
    skewed_df = df.filter(is_skewed)
    skewed_rollups = [measure.in_stages(skewed_df, key) for measure in measures]
    return unskewed_rollup.unionByName(
        attach_rollups(skewed_df.select(key).distinct(), skewed_rollups, key)
    )


def attach_rollups(
    spine: DataFrame, rollups: Sequence[DataFrame], key: str, may_repeat: bool = False
) -> DataFrame:
    """Left-join one-row-per-key rollups to a spine, filling missing lists with '' and counts with 0.

    Set `may_repeat` if a materialized spine can have duplicate keys, so that skewed keys are salted.
    """
    skewed_keys = may_repeat and find_skewed_keys(spine, [key])
    joined = spine.select(key).distinct() if skewed_keys else spine
    joined = reduce(lambda acc, rollup: acc.join(rollup, key, "left"), rollups, joined)
    if skewed_keys:
        joined = salted_join(
            spine, joined, [key], "left", heavy=skewed_keys, from_files=True
        )
    filled_cols = [
        F.coalesce(column, F.lit("" if dtype == "string" else 0)).alias(column)
        for rollup in rollups
        for column, dtype in rollup.dtypes
        if column != key
    ]
    return joined.select(*spine.columns, *filled_cols)


def _collect_list_in_slices(
    measure: OrderedList | DistinctList, df: DataFrame, key: str, order_by: str
) -> DataFrame:
    sliced = assign_range_slices(
        df.filter(F.col(measure.value).isNotNull()), [key], [order_by]
    )
    partial_lists = sliced.groupBy(key, SLICE_COLUMN).agg(measure.aggregate())
    return partial_lists.groupBy(key).agg(
        OrderedList(measure.name, measure.name, by=SLICE_COLUMN).aggregate()
    )
