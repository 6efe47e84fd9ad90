"""Build inputs: source paths, build options and source loaders."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.slots import ALL_SLOTS, code_column
from carespine.plans.bridge import DEFAULT_THRESHOLD
from carespine.runtime.files import FileListing
from carespine.runtime.scratch import materialize
from carespine.runtime.threads import run_in_parallel
from carespine.sources.extracts import Extract, read_csv_extract, read_parquet_extract
from carespine.sources.layouts import REGISTRY_HEADERS, ColumnMap, ColumnMaps
from carespine.sources.lines import parse_lines, read_lines
from carespine.sources.sinks import FILE_FORMATS, write_output
from carespine.sources.tables import empty_table, table_path, build_string_schema

# The state column of each source that is filtered in a single-state build.
STATE_COLUMNS = {"registry": "state", "facilities": "state_cd"}


@dataclass(frozen=True)
class SourcePaths:
    """A CSV or Parquet file, folder or glob for each source.

    Reassignments are not always published. Without them, enrollments are not needed either.
    """

    registry: str
    facilities: str
    enrollments: str | None = None
    reassignments: str | None = None

    def __post_init__(self) -> None:
        if self.reassignments and not self.enrollments:
            raise ValueError("reassignments cannot be resolved without enrollments")

    @classmethod
    def in_folder(cls, data_dir: str) -> "SourcePaths":
        """Return the paths of the four sources in `data_dir`."""
        tables = ("npi_registry", "facilities", "enrollments", "reassignments")
        return cls(*[table_path(data_dir, table) for table in tables])


@dataclass(frozen=True)
class BuildOptions:
    """Configuration for a build.

    Attributes:
        file_format: 'csv', 'parquet' or 'both'.
        threshold: The minimum name match score to link a facility to an organization.
        exact_names: Require identical normalized names instead of fuzzy matching.
        trusted_unique: Assume the registry has one row per NPI; skip deduplication and sorting.
        sort_taxonomies: Write bridge_npi_taxonomy sorted by NPI and slot.
        state: Filter providers and facilities to this state.
        quarantine_lines: Quarantine malformed registry lines instead of failing.
        column_maps: The source headers to read.
    """

    file_format: str = "csv"
    threshold: float = DEFAULT_THRESHOLD
    exact_names: bool = False
    trusted_unique: bool = False
    sort_taxonomies: bool = True
    state: str | None = None
    quarantine_lines: bool = False
    column_maps: ColumnMaps = field(default_factory=ColumnMaps)

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(f"file_format must be one of {', '.join(FILE_FORMATS)}")


PARQUET_BUILD = BuildOptions(file_format="parquet")


def load_source(
    spark: SparkSession,
    source: str,
    files: FileListing | None,
    options: BuildOptions,
    out_dir: str,
) -> DataFrame:
    """Load a source with its mapped column names, or return an empty table if it has no files.

    CSV is parsed once into a scratch table. Taxonomy code columns missing from all registry files
    are dropped, which is how downstream steps determine the slots in use.
    """
    column_map = getattr(options.column_maps, source)
    if not files:
        return empty_table(spark, build_string_schema(column_map))
    state_filter = F.lit(True)
    if options.state is not None and source in STATE_COLUMNS:
        state_filter = F.col(STATE_COLUMNS[source]) == options.state

    if source == "registry" and options.quarantine_lines:
        df, present_columns = load_registry_files(spark, files, out_dir, column_map)
    elif files.is_parquet:
        df, present_columns = read_parquet_extract(spark, files.pattern, column_map)
    else:
        df, present_columns = read_csv_extract(spark, files, column_map)
    return df.filter(state_filter).drop(
        *{code_column(slot) for slot in ALL_SLOTS} - present_columns
    )


def load_registry_files(
    spark: SparkSession,
    files: str | FileListing,
    out_dir: str,
    column_map: ColumnMap = REGISTRY_HEADERS,
) -> Extract:
    """Parse a glob of registry CSV files line by line and return the valid rows.

    Valid rows are written to `registry_rows`. Rejected lines go to `registry_quarantine` with their
    file, line number, text and rejection reason.
    """
    parsed = parse_lines(read_lines(spark, files), column_map, required="npi")
    records = materialize(parsed.records(), "registry-records")
    valid_df = records.filter("reason IS NULL").drop("line_text", "reason")
    rejected_df = records.filter("reason IS NOT NULL").drop(*column_map)
    stored_df, _, present_columns = run_in_parallel(
        spark,
        lambda: write_output(valid_df, out_dir, "registry_rows"),
        lambda: write_output(rejected_df, out_dir, "registry_quarantine"),
        parsed.present_columns,
    )
    return Extract(stored_df, present_columns)
