"""DataFrame helpers for operators that pass all input columns through to their output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_rows(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack all columns into a `row` struct to avoid name collisions with `temp_columns`."""
    aliased = [column.alias(name) for name, column in temp_columns.items()]
    return rows.select(F.struct("*").alias("row"), *aliased)


def unpack_rows(rows: DataFrame, **overrides: Column) -> DataFrame:
    """Unpack the `row` struct. Each override replaces the same-named column or is appended."""
    names = rows.schema["row"].dataType.names
    columns = [
        overrides.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in overrides.items())
    )
