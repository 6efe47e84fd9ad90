"""Test that wide rows are shuffled only for keys that require it. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from carespine.operators import joins, screening
from carespine.operators.dedup import deduplicate_by_key
from carespine.plans.jobs import build_dim_npi
from carespine.refresh import releases
from carespine.runtime.scratch import materialize
from carespine.sources.keyed_table import KeyedTable
from carespine.sources.tables import table_path
from tests.support.compare import assert_same_table
from tests.support.sessions import configured, measure_shuffle_write_bytes

ROW_COUNT = 5_000
TEXT_BYTES = 256 * ROW_COUNT


@pytest.fixture
def wide(spark):
    """Yield materialized rows with long, poorly compressible names, with auto-broadcast off."""
    name_expr = "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS org_name"
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield materialize(
            spark.range(ROW_COUNT).selectExpr("string(id) AS npi", name_expr), "wide"
        )


def test_build_shuffles_full_rows_only_for_duplicate_npis(spark, wide, tmp_path):
    duplicate_df = wide.filter("npi = '7'").withColumn("org_name", F.lit("!"))
    wide.union(duplicate_df).write.parquet(table_path(str(tmp_path), "npi_registry"))
    results = []
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: results.append(build_dim_npi(spark, str(tmp_path)))
    )
    assert shuffle_bytes < TEXT_BYTES / 4
    assert_same_table(
        results[0].select(wide.columns), wide.filter("npi <> '7'").union(duplicate_df)
    )


@pytest.mark.parametrize("cells", [1, 1_000])
def test_saturated_prefilter_does_not_change_deduplication_result(
    spark, monkeypatch, cells
):
    monkeypatch.setattr(screening, "CELLS", cells)
    df = spark.range(300).selectExpr("nullif(id % 250, 3) AS key", "-id AS value")
    assert_same_table(
        screening.deduplicate_stored_by_key(df, ["key"]),
        deduplicate_by_key(df, ["key"]),
    )


def test_read_after_upsert_does_not_shuffle_unchanged_rows(spark, wide, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["npi"], wide)
    updates_df = wide.filter("npi LIKE '%77'").withColumn("org_name", F.lit("new"))
    table.upsert(updates_df)
    assert measure_shuffle_write_bytes(spark, table.read().collect) < TEXT_BYTES / 4
    assert_same_table(table.read(), wide.filter("npi NOT LIKE '%77'").union(updates_df))


@pytest.mark.parametrize("cells", [1, 1_000])
def test_key_set_filters_exactly_above_broadcast_limit(wide, monkeypatch, cells):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(screening, "CELLS", cells)
    df = wide.replace("5", None)
    is_selected = F.expr("(npi LIKE '%77') <=> true")
    keys = screening.KeySet(df.filter(is_selected).select("npi"))
    assert_same_table(keys.inside(df, "npi"), df.filter(is_selected))
    assert_same_table(keys.outside(df, "npi"), df.filter(~is_selected))


def test_release_comparison_shuffles_one_short_digest_per_row_and_stage(
    spark, wide, monkeypatch
):
    monkeypatch.setattr(releases, "refresh_published", lambda *args: None)
    monkeypatch.setattr(releases, "read_published", lambda *args: wide)
    report_df = releases.run_releases(spark, [wide] * 3)
    assert (
        measure_shuffle_write_bytes(spark, report_df.collect)
        < 40 * ROW_COUNT * len(releases.TABLES) * 3
    )
    counts = {(row.stage, *row[2:]) for row in report_df.collect()}
    assert counts == {
        (1, ROW_COUNT, ROW_COUNT, 0),
        (2, ROW_COUNT, 0, 0),
        (3, ROW_COUNT, 0, 0),
    }
