from unittest.mock import Mock

import pytest

from carespine.runtime.files import FileListing, exists
from carespine.runtime.scratch import (
    materialize,
    release,
    get_checkpoint_folder,
    replace_materialized,
    temporary_scratch,
)
from carespine.runtime.threads import run_in_parallel
from tests.support.sessions import configured


def mock_session_without_checkpoint_dir(master):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, **{"conf.get.return_value": None})


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with configured(spark, allow_core_settings):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_temporary_scratch_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "kept")
    with temporary_scratch(spark):
        temp_files = materialize(outer_df, "removed").inputFiles()
    assert outer_df.count() == 3 and not any(exists(spark, file) for file in temp_files)


def test_cleanup_removes_only_superseded_table(spark, tmp_path):
    original_df = materialize(spark.range(3), "numbers")
    original_files = original_df.inputFiles()
    replacement_df = replace_materialized(
        original_df, original_df.filter("id > 0"), "numbers"
    )
    assert not any(exists(spark, file) for file in original_files)

    replacement_df.write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    release(external_df, replacement_df.select("id"))
    assert external_df.count() == replacement_df.count() == 2


@pytest.mark.parametrize("others", [0, 40])
def test_listing_fingerprint_detects_file_changes_and_ignores_markers(
    spark, tmp_path, others
):
    for index in range(others):
        (tmp_path / f"other{index}.csv").write_text("1")
    (tmp_path / "inner").mkdir()
    (tmp_path / "inner" / "a 100%.csv").write_text("1")
    listing = FileListing(spark, str(tmp_path))
    assert (
        listing.paths[0].endswith("/inner/a 100%.csv")
        and len(listing.paths) == 1 + others
    )
    fingerprint_before = listing.fingerprint()
    (tmp_path / "_SUCCESS").write_text("x")
    assert FileListing(spark, str(tmp_path)).fingerprint() == fingerprint_before
    (tmp_path / "inner" / "a 100%.csv").write_text("12")
    assert FileListing(spark, str(tmp_path)).fingerprint() != fingerprint_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_session_without_checkpoint_dir(master))


def test_local_mode_sets_default_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_parallel_actions_preserve_result_order_and_inherit_local_properties(spark):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("purpose", "nightly")
    try:
        results = run_in_parallel(
            spark, lambda: spark_context.getLocalProperty("purpose"), lambda: 2
        )
    finally:
        spark_context.setLocalProperty("purpose", None)
    assert results == ["nightly", 2]
