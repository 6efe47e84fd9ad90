"""Build orchestration: each table is computed once, written, and read back by downstream steps.

A completed table has a marker file with a fingerprint of its source files and options. A resumed
build reuses the tables whose fingerprint still matches and rebuilds the rest. A refreshed table
keeps the fingerprint of its original build, so it is reused until the monthly sources change.
"""

import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine import __version__
from carespine.operators.partitioning import sort_with_split_tiebreak
from carespine.plans.bridge import bridge_ccn_npi, bridge_ccn_npi_exact
from carespine.plans.coverage import coverage_report
from carespine.plans.inputs import (
    PARQUET_BUILD,
    STATE_COLUMNS,
    BuildOptions,
    SourcePaths,
    load_source,
)
from carespine.plans.master import master
from carespine.plans.tables import (
    bridge_npi_taxonomy,
    dim_ccn,
    dim_npi_from_files,
    filter_organizations,
    rel_reassignment,
)
from carespine.runtime.files import (
    FileListing,
    exists,
    join_path,
    read_marker,
    write_marker,
)
from carespine.runtime.threads import parallel_map
from carespine.sources.published import FINGERPRINT_FILE, WORK_FOLDER, finalize_revision
from carespine.sources.sinks import (
    FILE_FORMATS,
    resolve_output_folder,
    output_path,
    read_output,
    write_output,
)

# Paths inside a table's folder for its `Provenance` and for the data added by refreshes.
ORIGIN_FILE = "_ORIGIN"
REFRESH_FOLDER = "_refresh"


class Provenance(NamedTuple):
    """Build metadata for a table: its run ID, input fingerprints and options."""

    run_id: str
    fingerprint: str
    inputs: dict[str, str]
    options: dict[str, object]
    state: str | None
    is_sorted: bool
    has_csv: bool


class BuildStep(NamedTuple):
    """A table definition: `plan` takes `inputs` positionally and `options` as keyword arguments."""

    plan: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    options: tuple[str, ...] = ()


def _build_facility_links(
    facilities: DataFrame, providers: DataFrame, threshold: float, exact_names: bool
) -> DataFrame:
    if exact_names:
        return bridge_ccn_npi_exact(facilities, filter_organizations(providers))
    return bridge_ccn_npi(facilities, filter_organizations(providers), threshold)


BUILD_STEPS = {
    "dim_npi": BuildStep(dim_npi_from_files, ("registry",), ("trusted_unique",)),
    "bridge_npi_taxonomy": BuildStep(bridge_npi_taxonomy, ("registry",)),
    "dim_ccn": BuildStep(dim_ccn, ("facilities",)),
    "rel_reassignment": BuildStep(rel_reassignment, ("enrollments", "reassignments")),
    "bridge_ccn_npi": BuildStep(
        _build_facility_links, ("dim_ccn", "dim_npi"), ("threshold", "exact_names")
    ),
    "master": BuildStep(
        master,
        ("dim_npi", "bridge_npi_taxonomy", "rel_reassignment", "bridge_ccn_npi"),
        ("trusted_unique",),
    ),
    "coverage_report": BuildStep(
        coverage_report,
        (
            "dim_npi",
            "bridge_npi_taxonomy",
            "rel_reassignment",
            "dim_ccn",
            "bridge_ccn_npi",
        ),
    ),
}
TABLES = tuple(BUILD_STEPS)


@dataclass(frozen=True)
class BuildResult:
    """The tables of a build as stored in `out_dir`, and the names of those that were reused."""

    out_dir: str
    tables: dict[str, DataFrame]
    reused: frozenset[str]

    def summary(self) -> DataFrame:
        """Return one row per stored table with `table_name`, `row_count` and `reused`."""
        counts = [
            table.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.lit(name in self.reused).alias("reused"),
            )
            for name, table in self.tables.items()
        ]
        return reduce(DataFrame.union, counts)


def run_build(
    spark: SparkSession,
    sources: SourcePaths,
    out_dir: str | None,
    options: BuildOptions | None = None,
    tables: Sequence[str] = TABLES,
    resume: bool = False,
) -> BuildResult:
    """Write `tables` and their dependencies to `out_dir`; print the coverage report if included.

    Existing output is overwritten unless `resume` is set and it is complete and up to date. Nothing
    is written if a required source path matches no files.
    """
    build = _Build(
        spark,
        sources,
        resolve_output_folder(spark, out_dir),
        options or BuildOptions(),
        resume,
    )
    parallel_map(spark, build.fingerprint, resolve_lineage(*tables) - set(BUILD_STEPS))
    finalize_revision(spark, build.out_dir)
    outputs = dict(zip(tables, parallel_map(spark, build.get, tables)))
    if "coverage_report" in outputs:
        outputs["coverage_report"].show(truncate=False)
    return BuildResult(build.out_dir, outputs, frozenset(build.reused))


def read_table_if_current(
    spark: SparkSession, sources: SourcePaths, out_dir: str, name: str
) -> DataFrame | None:
    """Read a table from a Parquet build with default options, or return None if missing or stale.

    Also return None if it or an upstream table was refreshed, as it has diverged from the sources.
    """
    if not exists(spark, output_path(out_dir, name)):
        return None
    folders = [
        output_path(out_dir, table)
        for table in resolve_lineage(name) & set(BUILD_STEPS)
    ]
    if any(exists(spark, join_path(folder, REFRESH_FOLDER)) for folder in folders):
        return None
    build = _Build(spark, sources, out_dir, PARQUET_BUILD, resume=True)
    return read_output(spark, out_dir, name) if build.is_complete(name) else None


def resolve_lineage(*names: str) -> set[str]:
    """Return the given table names plus all their upstream tables and sources."""
    upstream = [
        resolve_lineage(*BUILD_STEPS[name].inputs)
        for name in names
        if name in BUILD_STEPS
    ]
    return set(names).union(*upstream)


def read_provenance(spark: SparkSession, table_folder: str) -> Provenance:
    """Read the provenance metadata of a completed table."""
    provenance_json = read_marker(spark, join_path(table_folder, ORIGIN_FILE))
    if not provenance_json or not read_marker(
        spark, join_path(table_folder, FINGERPRINT_FILE)
    ):
        raise ValueError(f"{table_folder} does not carry the marks of a finished build")
    return Provenance(**json.loads(provenance_json))


def write_version(
    rows: DataFrame,
    name: str,
    origin: Provenance,
    out_dir: str,
    parquet_dir: str | None = None,
) -> DataFrame:
    """Write a table and its marker files in each format, and return the stored Parquet copy."""

    def sort_if_required(df: DataFrame) -> DataFrame:
        return sort_with_split_tiebreak(df, ["npi", "slot"]) if origin.is_sorted else df

    stored_df = write_output(sort_if_required(rows), parquet_dir or out_dir, name)
    output_folders = [output_path(parquet_dir or out_dir, name)]
    if origin.has_csv:
        write_output(sort_if_required(stored_df), out_dir, name, "csv")
        output_folders.append(output_path(out_dir, name, "csv"))
    write_marker(
        rows.sparkSession,
        join_path(output_folders[0], ORIGIN_FILE),
        json.dumps(origin._asdict()),
    )
    for folder in output_folders:
        write_marker(
            rows.sparkSession, join_path(folder, FINGERPRINT_FILE), origin.fingerprint
        )
    return stored_df


class _Build:
    """The state of a single build run. Independent tables are built concurrently."""

    def __init__(
        self,
        spark: SparkSession,
        sources: SourcePaths,
        out_dir: str,
        options: BuildOptions,
        resume: bool,
    ):
        self.spark = spark
        self.sources = sources
        self.out_dir = out_dir
        self.options, self.resume = options, resume
        self.reused: set[str] = set()
        self._folders = dict.fromkeys(FILE_FORMATS[options.file_format], out_dir)
        self._folders.setdefault("parquet", join_path(out_dir, WORK_FOLDER))
        self._fingerprints: dict[str, str] = {}
        self._listings: dict[str, FileListing | None] = {}
        self._ready: dict[str, DataFrame] = {}
        self._locks = {
            name: threading.Lock() for name in [*BUILD_STEPS, *vars(sources)]
        }

    def fingerprint(self, name: str) -> str:
        """Return a hash of everything that determines the rows of a source or table."""
        if name not in self._fingerprints:
            components = (
                self._table_facts(name)
                if name in BUILD_STEPS
                else self._source_facts(name)
            )
            payload = json.dumps([__version__, name, components], sort_keys=True)
            self._fingerprints[name] = hashlib.sha256(payload.encode()).hexdigest()
        return self._fingerprints[name]

    def is_complete(self, name: str) -> bool:
        """Check whether every copy of a table was completed with the current sources and options."""
        stored_fingerprints = {
            read_marker(self.spark, marker) for marker in self._markers(name)
        }
        return stored_fingerprints == {self.fingerprint(name)}

    def get(self, name: str) -> DataFrame:
        """Return a source or table, loaded or built once by the first thread that requests it."""
        with self._locks[name]:
            if name not in self._ready:
                self._ready[name] = self._produce(name)
            return self._ready[name]

    def _produce(self, name: str) -> DataFrame:
        if name not in BUILD_STEPS:
            return load_source(
                self.spark, name, self._listings[name], self.options, self.out_dir
            )
        if self.resume and self.is_complete(name):
            self.reused.add(name)
            return read_output(self.spark, self._folders["parquet"], name)
        inputs = parallel_map(self.spark, self.get, BUILD_STEPS[name].inputs)
        return self._store(
            name, BUILD_STEPS[name].plan(*inputs, **self._options_of(name))
        )

    def _store(self, name: str, rows: DataFrame) -> DataFrame:
        # Overwriting a folder is not atomic, so invalidate its existing marker first.
        for marker in self._markers(name):
            if exists(self.spark, marker):
                write_marker(self.spark, marker, "")
        provenance = Provenance(
            uuid.uuid4().hex,
            self.fingerprint(name),
            {
                dependency: self.fingerprint(dependency)
                for dependency in BUILD_STEPS[name].inputs
            },
            self._options_of(name),
            self.options.state,
            self._is_sorted(name),
            "csv" in self._folders,
        )
        return write_version(
            rows, name, provenance, self.out_dir, self._folders["parquet"]
        )

    def _is_sorted(self, name: str) -> bool:
        sort_enabled = self.options.sort_taxonomies and not self.options.trusted_unique
        return sort_enabled and name == "bridge_npi_taxonomy"

    def _markers(self, name: str) -> list[str]:
        return [
            join_path(output_path(folder, name, file_format), FINGERPRINT_FILE)
            for file_format, folder in self._folders.items()
        ]

    def _options_of(self, name: str) -> dict[str, object]:
        return {
            option: getattr(self.options, option)
            for option in BUILD_STEPS[name].options
        }

    def _table_facts(self, name: str) -> list[object]:
        input_fingerprints = [
            self.fingerprint(dependency) for dependency in BUILD_STEPS[name].inputs
        ]
        return [input_fingerprints, self._options_of(name), self._is_sorted(name)]

    def _source_facts(self, name: str) -> list[object]:
        path = getattr(self.sources, name)
        files = self._listings[name] = FileListing(self.spark, path) if path else None
        return [
            files and files.fingerprint(),
            dict(getattr(self.options.column_maps, name)),
            self.options.state if name in STATE_COLUMNS else None,
            self.options.quarantine_lines and name == "registry",
        ]
