"""Helpers for writing synthetic rows to Parquet data folders and CSV files without Spark."""

import csv
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from carespine.sources.tables import SCHEMAS


def build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source table's schema, filling omitted columns with nulls."""
    with duckdb.connect(config={"threads": 1}) as connection:
        connection.sql(f"CREATE TABLE t ({SCHEMAS[table_name]})".replace("`", ""))
        schema = connection.table("t").to_arrow_table().schema
    timestamp_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(timestamp_type) if pa.types.is_timestamp(f.type) else f
        for f in schema
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write one Parquet file per source table; omitted tables are written with no rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_csv(path: Path, headers: Mapping[str, str], rows: Iterable[Mapping]) -> str:
    """Write rows to a CSV file, using `headers` to map column names to header labels."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(headers.values())
        writer.writerows([row.get(column) for column in headers] for row in rows)
    return str(path)


def get_modification_times(folder: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file and directory under `folder`."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}
