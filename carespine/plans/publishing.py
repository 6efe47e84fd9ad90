"""Validate published tables and export spreadsheet-sized extracts."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.operators.sequence import with_sequence_columns
from carespine.plans.build import BuildResult
from carespine.runtime.scratch import materialize
from carespine.runtime.threads import run_in_parallel
from carespine.sources.sinks import (
    CSV_WRITE_OPTIONS,
    FILE_FORMATS,
    output_path,
    read_output,
    require_safe_to_overwrite,
    write_output,
)

# Maximum number of rows in a worksheet, including the header.
MAX_SHEET_ROWS = 1_048_576

log = logging.getLogger(__name__)


def profile_output_formats(build: BuildResult) -> DataFrame:
    """Read each table in both formats and count rows, non-empty values and characters per column.

    Matching statistics across formats show that nothing was lost to quoting or trimming.
    """
    profiles = [
        _compute_column_stats(
            read_output(
                table.sparkSession, build.out_dir, name, file_format, table.schema
            )
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(file_format).alias("file_format"),
            "*",
        )
        for name, table in build.tables.items()
        for file_format in FILE_FORMATS["both"]
    ]
    return reduce(DataFrame.unionByName, profiles)


def report_oversized_tables(
    build: BuildResult, sheet_rows: int = MAX_SHEET_ROWS
) -> dict[str, int]:
    """Warn about tables that exceed `sheet_rows`, header included, and return their row counts."""
    oversized_df = build.summary().filter(F.col("row_count") + 1 > sheet_rows)
    row_counts = {row.table_name: row.row_count for row in oversized_df.collect()}
    for name, row_count in row_counts.items():
        log.warning(
            "%s has %d rows and does not fit a sheet of %d", name, row_count, sheet_rows
        )
    return row_counts


def write_sheet_extracts(
    master_df: DataFrame, out_dir: str, row_limit: int = MAX_SHEET_ROWS - 1
) -> DataFrame:
    """Write each state's rows, sorted by NPI, as CSV files of at most `row_limit` rows.

    `master_df` must have one row per NPI and may be filtered in any way. Each extract is one file
    in `extracts.csv/region=<state>/extract_no=<n>`. Return the manifest, with one row per extract.
    It is also written to `extract_manifest` with an additional `region` column.
    """
    if row_limit < 1:
        raise ValueError("row_limit must be at least 1")
    path = require_safe_to_overwrite(
        master_df.sparkSession, output_path(out_dir, "extracts", "csv"), "region="
    )
    numbered_df = with_sequence_columns(
        master_df.select("state", "npi"), ["state"], ["npi"]
    ).selectExpr(
        "state", "npi", f"int((position - 1) div {row_limit} + 1) AS extract_no"
    )
    numbered_df = materialize(numbered_df, "extract-numbers")
    # Most states fit in one sheet, so join the wide table only to the rows beyond the first extract.
    overflow_df = materialize(
        numbered_df.filter("extract_no > 1").drop("state"), "extract-overflow"
    )
    partition_columns = ["region", "extract_no"]
    writer = (
        master_df.join(overflow_df, "npi", "left")
        .fillna({"extract_no": 1})
        .withColumn("region", _state_folder_name())
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "npi")
        .write.partitionBy(*partition_columns)
        .options(
            **CSV_WRITE_OPTIONS, maxRecordsPerFile=0, partitionOverwriteMode="static"
        )
    )
    manifest = numbered_df.groupBy("state", "extract_no").agg(
        F.count("*").alias("row_count"),
        F.min("npi").alias("first_npi"),
        F.max("npi").alias("last_npi"),
        _state_folder_name().alias("region"),
    )
    _, stored_manifest = run_in_parallel(
        master_df.sparkSession,
        lambda: writer.save(path, "csv", "overwrite"),
        lambda: write_output(manifest, out_dir, "extract_manifest"),
    )
    return stored_manifest.drop("region")


def _state_folder_name() -> Column:
    """Map any `state` value to a folder name that is safe and unique on any file system."""
    state = F.col("state")
    sanitized_prefix = F.substring(F.regexp_replace(state, "[^A-Za-z0-9]+", "_"), 1, 30)
    fallback_name = F.concat(
        sanitized_prefix, F.lit("-"), F.substring(F.sha2(state, 256), 1, 16)
    )
    return (
        F.when(state.isNull(), "none")
        .when(state.rlike(r"\A[A-Z]{2}\z"), state)
        .otherwise(fallback_name)
    )


def _compute_column_stats(df: DataFrame) -> DataFrame:
    length_exprs, stats_exprs = [], []
    for column, dtype in df.dtypes:
        length_exprs.append(f"nullif(length(string({column})), 0) AS {column}")
        total_chars_expr = (
            f"coalesce(sum({column}), 0)" if dtype == "string" else "bigint(NULL)"
        )
        stats_exprs.append(
            f"struct('{column}' AS column_name, count(*) AS row_count, "
            f"count({column}) AS filled_count, {total_chars_expr} AS total_chars)"
        )
    stats_df = df.selectExpr(*length_exprs).selectExpr(
        f"array({', '.join(stats_exprs)}) AS figures"
    )
    return stats_df.select(F.inline("figures"))
