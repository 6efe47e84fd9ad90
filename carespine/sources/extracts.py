"""Read CSV or Parquet source extracts into string columns named by a column map.

Spark's CSV reader matches columns across files by position, which silently swaps columns when a
release reorders them. Files are therefore grouped by header, and each group is mapped by name.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from carespine.runtime.files import FileListing
from carespine.runtime.threads import parallel_map
from carespine.sources.layouts import ColumnMap
from carespine.sources.records import read_headers, read_records
from carespine.sources.tables import empty_table, build_string_schema


class Extract(NamedTuple):
    """Source rows with all mapped columns, and the set of columns present in at least one file."""

    rows: DataFrame
    present: frozenset[str]


def read_parquet_extract(
    spark: SparkSession, path: str, column_map: ColumnMap
) -> Extract:
    """Read Parquet files whose columns use either the source headers or the mapped names."""
    df = spark.read.option("mergeSchema", True).parquet(path)
    return bind_columns(
        df, [column_map.get(name, name) for name in df.columns], column_map
    )


def read_csv_extract(
    spark: SparkSession, files: str | FileListing, column_map: ColumnMap
) -> Extract:
    """Parse a CSV file, folder or glob into scratch tables. Columns may differ between files.

    Empty fields become null. A malformed record fails the read; use `carespine.sources.lines` to
    quarantine such records instead.
    """
    listing = files if isinstance(files, FileListing) else FileListing(spark, files)
    files_by_header = read_headers(spark, listing.paths)

    def read_group(header: tuple[str, ...]) -> Extract:
        mapped_headers = set(header).intersection(column_map.values())
        positions = sorted(map(header.index, mapped_headers)) or [0]
        field_positions = {f"field_{position}": position for position in positions}
        df = read_records(spark, files_by_header[header], header, field_positions)
        return bind_columns(
            df, [header[position] for position in positions], column_map
        )

    extracts = [
        Extract(empty_table(spark, build_string_schema(column_map)), frozenset())
    ]
    extracts += parallel_map(spark, read_group, files_by_header)
    return Extract(
        reduce(DataFrame.unionByName, [extract.rows for extract in extracts]),
        frozenset().union(*[extract.present for extract in extracts]),
    )


def bind_columns(
    df: DataFrame, header: Sequence[str], column_map: ColumnMap
) -> Extract:
    """Select the mapped columns as strings, given the source headers of `df` in column order.

    Headers must match exactly. Duplicates use the first occurrence, and missing ones yield nulls.
    """
    fields = [f"field_{position}" for position in range(len(header))]
    field_by_column = {
        column: fields[header.index(name)]
        for column, name in column_map.items()
        if name in header
    }
    select_exprs = [
        f"string({field_by_column.get(column, 'NULL')}) AS `{column}`"
        for column in column_map
    ]
    return Extract(
        df.toDF(*fields).selectExpr(*select_exprs), frozenset(field_by_column)
    )
