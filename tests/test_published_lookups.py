"""Test lookups against a copy of the build output, without access to the source data."""

import re
import shutil

import pyarrow.parquet as pq
import pytest

from carespine.cli import main
from carespine.directory import lookups
from carespine.directory.published import LOOKUPS, extract_sheets, run_lookup
from carespine.plans.jobs import spreadsheet_extracts
from tests.support.compare import assert_same_table, run_sql
from tests.support.folders import get_modification_times

PUSHED_FILTERS = {
    "orgs_by_state": "EqualTo(entity_type,2)",
    "providers_by_primary_taxonomy": "EqualTo(primary_taxonomy,282N00000X)",
    "bridged_providers": "Not(EqualTo(linked_ccns,))",
    "state_organizations": "EqualTo(state,NY)",
    "high_confidence_links": "GreaterThanOrEqual(match_score,95.0)",
    "active_providers": "EqualNullSafe(entity_type,1)",
}


@pytest.fixture
def download(awkward_build, tmp_path):
    """Yield a copy of only the build's data files and check that the test does not modify it."""
    ignore_metadata = shutil.ignore_patterns("_*", ".*")
    download_dir = str(
        shutil.copytree(awkward_build, tmp_path / "download", ignore=ignore_metadata)
    )
    mtimes_before = get_modification_times(download_dir)
    yield download_dir
    assert get_modification_times(download_dir) == mtimes_before


@pytest.mark.parametrize("name", LOOKUPS)
def test_lookup_scans_its_tables_with_filter_pushdown(
    spark, awkward_dir, download, capsys, name
):
    for result_df in (
        run_lookup(spark, download, name),
        getattr(lookups, name)(spark, download),
    ):
        result_df.explain("formatted")
        plan = capsys.readouterr().out
        assert PUSHED_FILTERS[name] in plan and "Python" not in plan
        assert len(re.findall(r"^\(\d+\) Scan", plan, re.MULTILINE)) == len(
            LOOKUPS[name].tables
        )
        assert all(download in file for file in result_df.inputFiles())
        assert_same_table(result_df, run_sql(awkward_dir, f"FROM {{{name}}}"))


def test_extracts_require_only_published_master(spark, awkward_dir, download, tmp_path):
    expected = run_sql(awkward_dir, "FROM {extract_manifest}")
    assert_same_table(extract_sheets(spark, download, str(tmp_path / "one")), expected)
    assert_same_table(
        spreadsheet_extracts(spark, download, str(tmp_path / "two")), expected
    )


def test_cli_passes_parameters_to_lookup(spark, awkward_dir, download, tmp_path):
    options = [
        "--published",
        download,
        "--out",
        str(tmp_path),
        "--set",
        "min_score=100",
    ]
    main(["lookup", "high_confidence_links", *options])
    expected = run_sql(
        awkward_dir, "FROM {high_confidence_links} WHERE match_score = 100"
    )
    assert_same_table(
        pq.read_table(tmp_path / "high_confidence_links_result.parquet"), expected
    )


def test_missing_table_error_includes_table_name(spark, download, tmp_path):
    shutil.copytree(f"{download}/master.parquet", tmp_path / "master.parquet")
    assert not run_lookup(spark, str(tmp_path), "bridged_providers").isEmpty()
    with pytest.raises(FileNotFoundError, match="bridge_ccn_npi"):
        run_lookup(spark, str(tmp_path), "high_confidence_links")


def test_lookup_on_sources_does_not_modify_up_to_date_build(
    spark, awkward_dir, awkward_build
):
    mtimes_before = get_modification_times(awkward_build)
    assert not lookups.state_organizations(spark, awkward_dir, awkward_build).isEmpty()
    assert get_modification_times(awkward_build) == mtimes_before
