"""Partition rows evenly across tasks, with or without preserving sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.runtime.files import is_input_smaller_than
from carespine.runtime.scratch import materialize
from carespine.runtime.settings import SHUFFLE_PARTITIONS

# The default Parquet row group size. A row group is read by one task regardless of input splits.
SINGLE_SPLIT_BYTES = 128 * 1024 * 1024

SLICE_COLUMN = "_slice"


def repartition_small_input(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition an input too small to have many splits, to parallelize expensive per-row work."""
    if not is_input_smaller_than(df, SINGLE_SPLIT_BYTES):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def sort_with_split_tiebreak(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows read directly from files, breaking ties by input split.

    A plain sort would send all tied rows, such as a large set of duplicates, to a single task.
    """
    with_split_id = df.withColumn("_split", F.spark_partition_id())
    return with_split_id.orderBy(*order_by, "_split").drop("_split")


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows into evenly sized slices, numbered in `SLICE_COLUMN`.

    The boundaries depend on Spark's range sampling, so the result is materialized to ensure that
    all downstream reads and retries see the same slices.
    """
    num_slices = SHUFFLE_PARTITIONS.get(df.sparkSession)
    partitioned = df.repartitionByRange(num_slices, *keys, *order_by)
    return materialize(
        partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()), "slices"
    )
