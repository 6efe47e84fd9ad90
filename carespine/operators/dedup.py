"""Deduplication and top-N selection per key, using an explicit sort order rather than file order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit in each map task before the shuffle, so even a heavily skewed key
    shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """Keep the first row per key according to `order_by`, with all of its columns.

    By default, rows are sorted by their non-key columns, ascending with nulls last, so the result
    does not depend on input order or partitioning.
    """
    if order_by is None:
        order_by = [
            F.asc_nulls_last(column) for column in df.columns if column not in keys
        ]
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")
