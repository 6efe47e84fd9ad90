"""Helpers for comparing tables, ignoring row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from carespine.sources.tables import SCHEMAS
from carespine.statements import expand_placeholders


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over a data folder, expanding `{name}` placeholders to library statements."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(expand_placeholders(sql)).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by value with nulls last."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return sorted(zip(*[column.to_pylist() for column in columns]), key=_sort_key)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, comparing doubles with a relative tolerance."""
    actual, expected = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_approx_equal, actual_rows, expected_rows)
    ):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows, expected {len(expected_rows)}\n"
            f"surplus: {list(extra)[:3]}\nmissing: {list(missing)[:3]}"
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row]


def _rows_approx_equal(got: tuple, wanted: tuple) -> bool:
    return got == wanted or all(
        math.isclose(a, b, rel_tol=1e-9) if {type(a), type(b)} == {float} else a == b
        for a, b in zip(got, wanted)
    )
