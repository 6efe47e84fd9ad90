"""Preconfigured build jobs that run on a data folder.

Each job writes its tables to `out_dir`, or to a new scratch folder, and returns its main table as
stored. Use `carespine.plans.build.run_build` for custom paths and options.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from carespine.plans.bridge import DEFAULT_THRESHOLD
from carespine.plans.build import TABLES, BuildResult, run_build
from carespine.plans.inputs import (
    PARQUET_BUILD,
    BuildOptions,
    SourcePaths,
    load_registry_files,
)
from carespine.plans.model import ProviderModel
from carespine.plans.publishing import (
    MAX_SHEET_ROWS,
    profile_output_formats,
    report_oversized_tables,
    write_sheet_extracts,
)
from carespine.sources.sinks import resolve_output_folder
from carespine.sources.tables import table_path


def build_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str | None = None,
    **options: object
) -> DataFrame:
    """Build a table and its dependencies as Parquet; `options` override `BuildOptions` fields."""
    sources = SourcePaths.in_folder(data_dir)
    build_options = replace(PARQUET_BUILD, **options)
    return run_build(spark, sources, out_dir, build_options, [table]).tables[table]


def ensure_current_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    tables: Sequence[str] = TABLES,
) -> BuildResult:
    """Build `tables` as Parquet, reusing any in `out_dir` that are up to date with the sources."""
    return run_build(
        spark, SourcePaths.in_folder(data_dir), out_dir, PARQUET_BUILD, tables, True
    )


def get_or_build_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the master table from `data_dir` or `out_dir`, building it if neither is reusable."""
    existing_df = ProviderModel(spark, data_dir).built("master")
    return (
        existing_df
        or ensure_current_build(spark, data_dir, out_dir, ["master"]).tables["master"]
    )


def build_master(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Build all seven tables and return the master table, which consolidates the data per NPI."""
    options = BuildOptions(file_format=file_format)
    return run_build(spark, SourcePaths.in_folder(data_dir), out_dir, options).tables[
        "master"
    ]


def build_national_trusted_unique(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the standard national build: NPIs assumed unique, no reassignments, Parquet only."""
    sources = replace(
        SourcePaths.in_folder(data_dir), enrollments=None, reassignments=None
    )
    options = replace(PARQUET_BUILD, trusted_unique=True)
    return run_build(spark, sources, out_dir, options).tables["master"]


def build_master_from_monthly_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Build all seven tables from monthly registry CSV files with schema drift.

    `files` is a glob of those files; it defaults to the `registry_lines` table in `data_dir`.
    """
    registry_path = files or table_path(data_dir, "registry_lines")
    sources = replace(SourcePaths.in_folder(data_dir), registry=registry_path)
    options = replace(PARQUET_BUILD, quarantine_lines=True)
    return run_build(spark, sources, out_dir, options).tables["master"]


def build_state_slice(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, state: str = "NY"
) -> DataFrame:
    """Build one state's seven tables as CSV, warning if any exceeds the spreadsheet row limit."""
    options = BuildOptions(file_format="csv", state=state)
    build = run_build(spark, SourcePaths.in_folder(data_dir), out_dir, options)
    report_oversized_tables(build)
    return build.tables["master"]


def resume_build(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Resume an interrupted build in `out_dir`; return each table's row count and reuse status."""
    return ensure_current_build(spark, data_dir, out_dir).summary()


def build_dim_npi(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the provider dimension: one cleaned row per NPI."""
    return build_table(spark, data_dir, "dim_npi", out_dir)


def build_bridge_npi_taxonomy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, ordered: bool = True
) -> DataFrame:
    """Build the long-format table of provider specialties, sorted by NPI and slot by default."""
    return build_table(
        spark, data_dir, "bridge_npi_taxonomy", out_dir, sort_taxonomies=ordered
    )


def build_rel_reassignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the links from individuals to the organizations that they may bill under."""
    return build_table(spark, data_dir, "rel_reassignment", out_dir)


def build_dim_ccn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the facility dimension: one row per certification number (CCN)."""
    return build_table(spark, data_dir, "dim_ccn", out_dir)


def build_bridge_ccn_npi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Link each facility to the organization in its ZIP with the most similar name."""
    return build_table(spark, data_dir, "bridge_ccn_npi", out_dir, threshold=threshold)


def build_bridge_ccn_npi_exact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link facilities only to organizations in their ZIP with an identical normalized name."""
    return build_table(spark, data_dir, "bridge_ccn_npi", out_dir, exact_names=True)


def build_coverage_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the coverage report: ten counts and the two known gaps in the public data."""
    return build_table(spark, data_dir, "coverage_report", out_dir)


def load_registry_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load monthly registry CSV files into one table, quarantining malformed lines.

    `files` is a glob of those files; it defaults to the `registry_lines` table in `data_dir`.
    """
    path = files or table_path(data_dir, "registry_lines")
    return load_registry_files(spark, path, resolve_output_folder(spark, out_dir)).rows


def publish_csv_and_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the seven tables as CSV and Parquet and return column statistics for each format."""
    options = BuildOptions(file_format="both")
    return profile_output_formats(
        run_build(spark, SourcePaths.in_folder(data_dir), out_dir, options)
    )


def spreadsheet_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    row_limit: int = MAX_SHEET_ROWS - 1,
) -> DataFrame:
    """Split the master table into spreadsheet-sized CSV files per state and return the manifest."""
    master_df = get_or_build_master(spark, data_dir, out_dir)
    return write_sheet_extracts(
        master_df, resolve_output_folder(spark, out_dir), row_limit
    )
