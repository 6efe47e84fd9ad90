"""Add group-level aggregates to each row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from carespine.operators.joins import salted_join


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named aggregates over each group of non-null `keys` to the group's rows.

    A window function would process each group in a single task. Pre-aggregating and joining back
    scales even when one group holds most of the table. `df` is read twice.
    """
    totals = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return salted_join(df, totals, keys)
