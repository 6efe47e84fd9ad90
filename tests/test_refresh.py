"""Test that refreshed tables match a full rebuild, including after an interrupted refresh."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carespine.cli import main
from carespine.operators import joins
from carespine.plans.build import TABLES, run_build
from carespine.plans.inputs import BuildOptions, SourcePaths
from carespine.plans.jobs import build_dim_npi, build_table
from carespine.plans.model import ProviderModel
from carespine.refresh import store
from carespine.refresh.identity import (
    split_update_batches,
    registry_weekly_upsert,
    with_update_ids,
)
from carespine.refresh.links import refresh_facility_links
from carespine.refresh.master import refresh_master, refresh_published
from carespine.refresh.releases import run_releases
from carespine.sources import published
from carespine.sources.sinks import read_output
from carespine.sources.tables import read_table, table_path
from carespine.streaming.registry import stream_taxonomy_bridge_upsert
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_table, to_sorted_rows, run_sql
from tests.support.folders import (
    build_arrow_table,
    get_modification_times,
    write_data_folder,
)

REFRESHED_REGISTRY_CTE = "WITH npi_registry AS {refreshed_registry} "

# The tables that each job must bring up to date.
REFRESHED_TABLES_BY_JOB = {
    registry_weekly_upsert: ["dim_npi"],
    stream_taxonomy_bridge_upsert: ["bridge_npi_taxonomy"],
    refresh_facility_links: ["bridge_ccn_npi"],
    refresh_master: [*TABLES, "master"],
}


@pytest.fixture
def out_dir(awkward_build, tmp_path):
    return str(shutil.copytree(awkward_build, tmp_path / "out"))


@pytest.fixture
def updates(spark, awkward_dir):
    return read_table(spark, awkward_dir, "registry_updates")


def assert_matches_full_rebuild(
    out_dir, data_dir, tables=TABLES, registry=REFRESHED_REGISTRY_CTE
):
    """Assert that the tables, read as plain Parquet, match a full rebuild."""
    for name in tables:
        actual = pq.read_table(Path(out_dir, f"{name}.parquet"))
        assert_same_table(actual, run_sql(data_dir, f"{registry}FROM {{{name}}}"))


@pytest.mark.parametrize("job", REFRESHED_TABLES_BY_JOB, ids=lambda job: job.__name__)
def test_refresh_tracks_monthly_builds_in_same_directory(spark, tmp_path, job):
    sources = generate_edge_case_tables()
    tables = REFRESHED_TABLES_BY_JOB[job]
    out_dir = str(tmp_path / "out")
    data_dir = write_data_folder(tmp_path / "data", **sources)
    for month, build_first in enumerate([True, True, False]):
        registry = build_arrow_table(
            "npi_registry", sources["npi_registry"][:: month + 1]
        )
        pq.write_table(registry, table_path(data_dir, "npi_registry"))
        if build_first:
            build_table(spark, data_dir, tables[-1], out_dir)
            assert_matches_full_rebuild(out_dir, data_dir, tables[-1:], registry="")
        job(spark, data_dir, out_dir)
        assert_matches_full_rebuild(out_dir, data_dir, tables)


def test_stream_reprocesses_feed_after_rebuild_from_same_registry(
    spark, awkward_dir, out_dir
):
    stream_taxonomy_bridge_upsert(spark, awkward_dir, out_dir)
    build_table(spark, awkward_dir, "bridge_npi_taxonomy", out_dir)
    stream_taxonomy_bridge_upsert(spark, awkward_dir, out_dir)
    assert_matches_full_rebuild(out_dir, awkward_dir, ["bridge_npi_taxonomy"])
    actual = pq.read_table(
        Path(out_dir, "bridge_npi_taxonomy.parquet"), columns=["npi", "slot"]
    )
    assert actual == actual.sort_by([("npi", "ascending"), ("slot", "ascending")])


def test_batch_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, out_dir, updates
):
    early_df, middle_df, late_df = split_update_batches(updates, 3)
    for batches in [(late_df, middle_df), (late_df, early_df)]:
        table = store.RecordTable(spark, out_dir, "dim_npi")
        for batch_df in batches:
            table.merge(batch_df)
        store.publish(spark, out_dir, {"dim_npi": table.state()})
    expected = run_sql(awkward_dir, "FROM {updated_identities}")
    assert_same_table(with_update_ids(spark, out_dir, "dim_npi"), expected)


def test_master_refresh_includes_separately_refreshed_bridge(
    spark, awkward_dir, out_dir
):
    changes = refresh_facility_links(spark, awkward_dir, out_dir).collect()
    assert {row.change_type for row in changes} >= {"added", "removed", "relinked"}
    assert refresh_facility_links(spark, awkward_dir, out_dir).isEmpty()
    expected = run_sql(awkward_dir, "FROM {master_changes}")
    assert_same_table(refresh_master(spark, awkward_dir, out_dir), expected)
    assert_matches_full_rebuild(out_dir, awkward_dir)


def test_refresh_handles_npi_count_above_broadcast_limit(
    spark, awkward_dir, out_dir, updates, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    expected = run_sql(awkward_dir, "FROM {master_changes}")
    assert_same_table(refresh_published(spark, out_dir, updates), expected)
    assert_matches_full_rebuild(out_dir, awkward_dir)


def fail_on_nth_call(func, n):
    calls = []

    def wrapper(*args):
        calls.append(args)
        if len(calls) >= n:
            raise InterruptedError
        return func(*args)

    return wrapper


def test_refresh_interrupted_during_write_leaves_tables_unchanged(
    spark, awkward_dir, out_dir, updates, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "write_version", fail_on_nth_call(store.write_version, 3))
        refresh_published(spark, out_dir, updates)
    assert_matches_full_rebuild(out_dir, awkward_dir, registry="")

    expected = run_sql(awkward_dir, "FROM {master_changes}")
    assert_same_table(refresh_published(spark, out_dir, updates), expected)
    assert_matches_full_rebuild(out_dir, awkward_dir)
    mtimes_before = get_modification_times(out_dir)
    assert refresh_published(spark, out_dir, updates).isEmpty()
    assert get_modification_times(out_dir) == mtimes_before


def test_refresh_interrupted_after_commit_is_fully_applied(
    spark, awkward_dir, out_dir, updates, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(published, "move", fail_on_nth_call(published.move, 4))
        refresh_published(spark, out_dir, updates)
    for name in TABLES:
        expected = run_sql(awkward_dir, f"{REFRESHED_REGISTRY_CTE}FROM {{{name}}}")
        assert_same_table(published.read_published(spark, out_dir, name), expected)

    assert refresh_master(spark, awkward_dir, out_dir).isEmpty()
    assert_matches_full_rebuild(out_dir, awkward_dir)


def test_cli_refresh_preserves_build_threshold_and_updates_csv_output(
    spark, awkward_dir, tmp_path
):
    options = BuildOptions("both", threshold=70)
    out_dir = str(tmp_path / "out")
    run_build(spark, SourcePaths.in_folder(awkward_dir), out_dir, options)
    updates_path = table_path(awkward_dir, "registry_updates")
    main(["refresh", "--published", out_dir, "--updates", updates_path])

    registry = run_sql(awkward_dir, "FROM {refreshed_registry}").to_pylist()
    refreshed_dir = write_data_folder(
        tmp_path / "later", **generate_edge_case_tables() | {"npi_registry": registry}
    )
    expected_df = build_table(spark, refreshed_dir, "bridge_ccn_npi", threshold=70)
    assert_same_table(read_output(spark, out_dir, "bridge_ccn_npi"), expected_df)
    csv_df = read_output(spark, out_dir, "bridge_ccn_npi", "csv", expected_df.schema)
    assert_same_table(csv_df, expected_df.replace("", None))


def test_read_published_uses_latest_build_across_formats(spark, empty_dir, out_dir):
    run_build(
        spark,
        SourcePaths.in_folder(empty_dir),
        out_dir,
        BuildOptions("csv"),
        ["dim_npi"],
    )
    assert published.read_published(spark, out_dir, "dim_npi").isEmpty()


def test_refresh_rejects_tables_from_different_builds(
    spark, empty_dir, out_dir, updates
):
    build_dim_npi(spark, empty_dir, out_dir)
    with pytest.raises(ValueError, match="different builds"):
        refresh_published(spark, out_dir, updates)


def test_monthly_registry_analyses_ignore_refreshed_tables(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, **generate_edge_case_tables())
    registry_weekly_upsert(spark, data_dir, data_dir, batch_count=1)
    monthly_providers = run_sql(data_dir, "FROM {dim_npi}")
    assert_same_table(ProviderModel(spark, data_dir).providers(), monthly_providers)


def test_each_release_reports_added_and_removed_row_counts(spark, tmp_path):
    provider = {"npi": "1", "entity_type": "1", "taxonomy_code_1": "A"}
    updated_at = generate_edge_case_tables()["registry_updates"][0]["updated_at"]
    update = {
        **provider,
        "taxonomy_code_1": "B",
        "update_id": 1,
        "updated_at": updated_at,
    }
    registry = [provider, provider, {"npi": "2"}]
    data_dir = write_data_folder(
        tmp_path, npi_registry=registry, registry_updates=[update]
    )
    stages = [
        SourcePaths.in_folder(data_dir),
        read_table(spark, data_dir, "registry_updates"),
    ]
    report = {row[:2]: row[2:] for row in to_sorted_rows(run_releases(spark, stages))}
    assert len(report) == 14
    assert report[1, "master"] == (2, 2, 0) and report[2, "master"] == (2, 1, 1)
    assert report[2, "bridge_npi_taxonomy"] == (1, 1, 2)
    assert report[2, "coverage_report"] == (12, 1, 1) and report[2, "dim_ccn"] == (
        0,
        0,
        0,
    )
