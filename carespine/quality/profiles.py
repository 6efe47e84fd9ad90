"""Source profiling to detect empty columns, truncated identifiers and renamed headers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import is_non_empty
from carespine.functions.slots import code_column, present_slots
from carespine.operators.rollup import SEPARATOR
from carespine.sources.layouts import REGISTRY_HEADERS, ColumnMap
from carespine.sources.lines import parse_lines, read_lines
from carespine.sources.tables import BUILD_SOURCES, read_table, table_path


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four sources."""
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in BUILD_SOURCES}
    )


def registry_header_drift(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Report missing and unexpected headers in each monthly registry file.

    `files` is a glob of CSV files. By default, the raw lines are read from `data_dir`.
    """
    return detect_header_drift(
        read_lines(spark, files or table_path(data_dir, "registry_lines"))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's blank count, exact distinct count, length range and top frequency.

    All columns must be strings.
    """
    profiles = [
        _profile_table(df).select(F.lit(name).alias("source_table"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def detect_header_drift(
    lines: DataFrame, column_map: ColumnMap = REGISTRY_HEADERS
) -> DataFrame:
    """Report each file's missing columns, unknown headers, taxonomy slot count and line counts."""
    parsed = parse_lines(lines, column_map, required="npi")
    header_lines = lines.filter("line_no = 1").select("file_name")
    line_statuses = parsed.data.select(
        "file_name", F.col("reason").isNull().alias("accepted")
    )
    line_counts = (
        line_statuses.unionByName(header_lines, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if("accepted").alias("accepted_lines"),
            F.count_if(~F.col("accepted")).alias("rejected_lines"),
        )
    )

    header = F.coalesce("header", F.array())
    expected = F.lit(list(column_map))
    missing = F.filter(
        expected, lambda _, index: F.zeroifnull(F.get("positions", index)) == 0
    )
    unknown = F.array_except(header, F.lit(["", *column_map.values()]))
    code_columns = F.lit([code_column(slot) for slot in present_slots(column_map)])
    return line_counts.join(parsed.headers, "file_name", "left").select(
        "file_name",
        F.size(header).alias("field_count"),
        _concat_sorted(missing).alias("missing_columns"),
        _concat_sorted(unknown).alias("unknown_headers"),
        F.size(F.array_except(code_columns, missing)).alias("slot_count"),
        "accepted_lines",
        "rejected_lines",
    )


def _profile_table(df: DataFrame) -> DataFrame:
    unpivoted = df.select(F.posexplode(F.array(*df.columns)).alias("position", "value"))
    column_stats = (
        unpivoted.filter(is_non_empty("value"))
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("filled_count"),
            F.count("*").alias("distinct_count"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
            F.max("count").alias("top_count"),
        )
    )
    all_columns = df.agg(F.count("*").alias("row_count")).select(
        "row_count", F.posexplode(F.lit(df.columns)).alias("position", "column_name")
    )
    return (
        all_columns.join(column_stats, "position", "left")
        .fillna(0, ["filled_count", "distinct_count", "top_count"])
        .selectExpr(
            "column_name",
            "row_count",
            "row_count - filled_count AS blank_count",
            "distinct_count",
            "min_length",
            "max_length",
            "top_count",
        )
    )


def _concat_sorted(values: Column) -> Column:
    return F.array_join(F.sort_array(values), SEPARATOR)
