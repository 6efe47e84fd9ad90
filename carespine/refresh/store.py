"""State management for refreshing published tables in place.

Each refreshed table stores the versions of its applied updates in a sidecar directory that Parquet
readers ignore. These versions are used to skip stale or duplicate updates and to find out-of-date
NPIs in derived tables. All refresh state lives inside the table's directory, so the next build
replaces it along with the data and becomes the baseline for later refreshes.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.operators.dedup import deduplicate_by_key
from carespine.plans.build import (
    REFRESH_FOLDER,
    BUILD_STEPS,
    Provenance,
    read_provenance,
    write_version,
)
from carespine.plans.tables import bridge_npi_taxonomy, identity_rows
from carespine.runtime.files import exists, join_path
from carespine.runtime.scratch import materialize
from carespine.runtime.threads import parallel_map
from carespine.sources.keyed_table import KeyedTable
from carespine.sources.published import (
    finalize_revision,
    new_revision,
    require_published_path,
    read_published,
)
from carespine.sources.sinks import output_path
from carespine.sources.tables import empty_table

VERSION_COLUMNS = ("updated_at", "update_id")

_VERSIONS_SCHEMA = "npi string, updated_at timestamp, update_id bigint"

# Tables derived solely from registry records, mapped to their transformation functions.
RECORD_TABLES = {"dim_npi": identity_rows, "bridge_npi_taxonomy": bridge_npi_taxonomy}


class TableState(NamedTuple):
    """A table's rows, its applied update versions, and whether it has unpublished changes."""

    rows: DataFrame
    versions: DataFrame
    is_new: bool


def read_published_state(spark: SparkSession, out_dir: str, table: str) -> TableState:
    """Read a published table's state. It must come from the same build as its upstream tables."""
    provenance = read_published_provenance(spark, out_dir, table)
    for name, fingerprint in provenance.inputs.items():
        if (
            name in BUILD_STEPS
            and read_published_provenance(spark, out_dir, name).fingerprint
            != fingerprint
        ):
            raise ValueError(
                f"{table} and {name} in {out_dir} come from different builds"
            )
    if provenance.state or provenance.options.get("exact_names"):
        raise ValueError(
            "a build of one state, or with exact names, cannot be refreshed"
        )
    versions_path = join_path(
        require_published_path(spark, out_dir, table), REFRESH_FOLDER, "versions"
    )
    applied_versions = empty_table(spark, _VERSIONS_SCHEMA)
    if exists(spark, versions_path):
        applied_versions = spark.read.schema(_VERSIONS_SCHEMA).parquet(versions_path)
    return TableState(read_published(spark, out_dir, table), applied_versions, False)


def read_published_provenance(
    spark: SparkSession, out_dir: str, table: str
) -> Provenance:
    """Read the build provenance of a published table."""
    return read_provenance(spark, require_published_path(spark, out_dir, table))


class RecordTable:
    """A table derived solely from each NPI's latest record: `dim_npi` or `bridge_npi_taxonomy`.

    Merging a batch writes only that batch's rows. They are durable immediately, but only become
    visible in the published table once its `state` is published.
    """

    def __init__(self, spark: SparkSession, out_dir: str, name: str):
        finalize_revision(spark, out_dir)
        rows, versions, _ = read_published_state(spark, out_dir, name)
        pending_dir = join_path(
            require_published_path(spark, out_dir, name), "_pending"
        )
        self._derive = RECORD_TABLES[name]
        self._rows = KeyedTable(spark, join_path(pending_dir, "rows"), ["npi"], rows)
        self._versions = KeyedTable(
            spark, join_path(pending_dir, "versions"), ["npi"], versions
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch, skipping stale and duplicate updates so batches can arrive in any order.

        Versions are written last, so an interrupted merge is safe to retry.
        """
        version = F.struct(*VERSION_COLUMNS)
        applied = self._versions.read().select(
            F.col("npi").alias("known"), version.alias("have")
        )
        is_stale = (F.col("npi") == F.col("known")) & (version <= F.col("have"))
        upserts = materialize(
            get_latest_updates(updates).join(applied, is_stale, "left_anti"), "updates"
        )
        if not upserts.isEmpty():
            self._rows.upsert(self._derive(upserts), deleted_keys=upserts)
            self._versions.upsert(upserts.select("npi", *VERSION_COLUMNS))

    def state(self) -> TableState:
        """Return the current table state, including all merged batches."""
        return TableState(
            self._rows.read(), self._versions.read(), self._versions.exists()
        )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per NPI by `updated_at`, breaking ties by highest `update_id`."""
    return deduplicate_by_key(
        updates, ["npi"], [F.desc(column) for column in VERSION_COLUMNS]
    )


def find_out_of_sync_npis(current: DataFrame, target: DataFrame) -> DataFrame:
    """Materialize and return the NPIs that differ between two version tables."""
    symmetric_diff = current.subtract(target).union(target.subtract(current))
    return materialize(symmetric_diff.select("npi").distinct(), "lagging")


def publish(
    spark: SparkSession, out_dir: str, states: Mapping[str, TableState]
) -> None:
    """Atomically replace the changed tables. Their `states` can no longer be read afterwards."""
    changed = [name for name, state in states.items() if state.is_new]
    if not changed:
        return
    with new_revision(spark, out_dir) as revision_dir:
        parallel_map(
            spark,
            lambda name: stage_table_state(states[name], name, out_dir, revision_dir),
            changed,
        )


def stage_table_state(
    state: TableState, name: str, out_dir: str, revision_dir: str
) -> TableState:
    """Write a changed state to `revision_dir` and return a state backed by the staged files.

    Downstream tables can then read Parquet instead of recomputing it. The returned state is only
    valid until the revision is committed.
    """
    if not state.is_new:
        return state
    spark = state.rows.sparkSession
    rows = write_version(
        state.rows, name, read_published_provenance(spark, out_dir, name), revision_dir
    )
    versions_path = join_path(
        output_path(revision_dir, name), REFRESH_FOLDER, "versions"
    )
    state.versions.write.parquet(versions_path)
    return TableState(
        rows, spark.read.schema(_VERSIONS_SCHEMA).parquet(versions_path), True
    )
