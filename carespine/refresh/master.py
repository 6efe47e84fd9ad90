"""Incrementally refresh a published build, recomputing only rows that the updates can affect."""

from pyspark.sql import DataFrame, SparkSession

from carespine.operators.rollup import attach_rollups
from carespine.operators.screening import KeySet
from carespine.plans.build import BUILD_STEPS, TABLES
from carespine.plans.coverage import coverage_report
from carespine.plans.jobs import ensure_current_build
from carespine.plans.master import (
    roll_up_facilities,
    roll_up_incoming_reassignments,
    roll_up_outgoing_reassignments,
    roll_up_taxonomies,
)
from carespine.refresh.links import refresh_published_links
from carespine.refresh.store import (
    RECORD_TABLES,
    RecordTable,
    TableState,
    find_out_of_sync_npis,
    read_published_state,
    stage_table_state,
)
from carespine.runtime.scratch import materialize
from carespine.runtime.threads import run_in_parallel, parallel_map
from carespine.sources.published import new_revision
from carespine.sources.tables import read_table


def refresh_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply registry updates to the published tables and return the changed master rows.

    The tables are built first if `out_dir` has no build for the current sources.
    """
    build = ensure_current_build(spark, data_dir, out_dir)
    return refresh_published(
        spark, build.out_dir, read_table(spark, data_dir, "registry_updates")
    )


def refresh_published(
    spark: SparkSession, out_dir: str, updates: DataFrame
) -> DataFrame:
    """Apply a batch of registry updates to all seven tables in `out_dir` without reading sources.

    The result is equivalent to a full build from the updated registry. The tables are committed
    atomically, and are left unchanged if the batch has no new updates. Returns the new or changed
    master rows, with a `change_type` of 'insert' or 'update'.
    """
    targets = {name: RecordTable(spark, out_dir, name) for name in RECORD_TABLES}
    states = {
        name: read_published_state(spark, out_dir, name)
        for name in TABLES
        if name not in targets
    }
    with new_revision(spark, out_dir) as revision_dir:

        def stage_table(name: str, state: TableState) -> None:
            states[name] = stage_table_state(state, name, out_dir, revision_dir)

        def merge_and_stage(name: str) -> None:
            targets[name].merge(updates)
            stage_table(name, targets[name].state())

        def merge_and_relink() -> None:
            merge_and_stage("dim_npi")
            links, _ = refresh_published_links(spark, out_dir, states["dim_npi"])
            stage_table("bridge_ccn_npi", links)

        run_in_parallel(
            spark, merge_and_relink, lambda: merge_and_stage("bridge_npi_taxonomy")
        )
        inputs = [states[name] for name in BUILD_STEPS["master"].inputs]
        master, changes = refresh_master_state(states["master"], *inputs)
        counts = coverage_report(
            *[states[name].rows for name in BUILD_STEPS["coverage_report"].inputs]
        )
        report = states["coverage_report"]._replace(rows=counts, is_new=master.is_new)
        downstream = {"master": master, "coverage_report": report}
        parallel_map(
            spark, lambda name: stage_table(name, downstream[name]), downstream
        )
    return changes


def refresh_master_state(
    old_master: TableState,
    providers: TableState,
    taxonomies: TableState,
    reassignments: TableState,
    links: TableState,
) -> tuple[TableState, DataFrame]:
    """Refresh `old_master` from the given tables; return its state and the new or changed rows."""
    versions = providers.versions.union(taxonomies.versions).distinct()
    stale_npis, new_links = run_in_parallel(
        old_master.rows.sparkSession,
        lambda: find_out_of_sync_npis(old_master.versions, versions),
        lambda: materialize(roll_up_facilities(links.rows), "facility-lists"),
    )
    old_links = old_master.rows.filter("linked_ccns <> ''").select(new_links.columns)
    relinked_npis = (
        old_links.subtract(new_links).union(new_links.subtract(old_links)).select("npi")
    )
    affected_npis = materialize(stale_npis.union(relinked_npis).distinct(), "touched")
    affected_keys = KeySet(affected_npis)

    def filter_affected(df: DataFrame, key: str = "npi") -> DataFrame:
        return materialize(affected_keys.inside(df, key), "affected")

    billing = reassignments.rows.select("ind_npi", "bill_npi", "bill_org_name")
    old_rows, identities, *rollups = run_in_parallel(
        affected_npis.sparkSession,
        lambda: materialize(
            affected_keys.inside(old_master.rows, "npi").distinct(), "old-rows"
        ),
        lambda: affected_keys.inside(providers.rows, "npi"),
        lambda: roll_up_taxonomies(filter_affected(taxonomies.rows)),
        lambda: roll_up_outgoing_reassignments(filter_affected(billing, "ind_npi")),
        lambda: roll_up_incoming_reassignments(
            filter_affected(billing.drop("bill_org_name"), "bill_npi")
        ),
    )
    new_rows = attach_rollups(identities, [*rollups, new_links], "npi")
    new_rows = materialize(new_rows, "new-rows")

    existing = (
        old_rows.selectExpr("npi", "'update' AS change_type").distinct().hint("merge")
    )
    changes = (
        new_rows.subtract(old_rows)
        .join(existing, "npi", "left")
        .fillna("insert", "change_type")
    )
    refreshed_rows = affected_keys.outside(old_master.rows, "npi").unionByName(new_rows)
    return TableState(refreshed_rows, versions, not affected_npis.isEmpty()), changes
