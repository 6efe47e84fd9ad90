"""A stream's final result depends on neither batch boundaries, arrival order nor crashes."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from carespine.runtime.files import exists
from carespine.streaming import candidates, feeds, registry, screening
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_table, to_sorted_rows, run_sql
from tests.support.folders import build_arrow_table
from tests.support.jobs import SQL_STATEMENT_BY_JOB

FEED_BY_JOB = {
    registry.stream_taxonomy_bridge_upsert: "registry_updates",
    registry.stream_provider_status: "registry_updates",
    registry.stream_weekly_update_counts: "registry_updates",
    candidates.stream_facility_candidates: "registry_updates",
    screening.stream_claims_screening: "payer_claims",
}


def drain_and_crash_after_the_second_write(stream, write_batch, *arguments):
    def write_then_crash(batch, batch_id):
        write_batch(batch, batch_id)
        if batch_id == 1:
            raise OSError("lost before the checkpoint")

    feeds.drain(stream, write_then_crash, *arguments)


@pytest.mark.parametrize("job", FEED_BY_JOB, ids=lambda job: job.__name__)
def test_a_crashed_stream_resumes_without_losing_or_doubling(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables()
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    feed = FEED_BY_JOB[job]
    (data_dir / f"{feed}.parquet").mkdir(parents=True)
    for table in ("npi_registry", "facilities"):
        pq.write_table(
            build_arrow_table(table, tables[table]), data_dir / f"{table}.parquet"
        )

    def deliver(number):
        rows = tables[feed][number::3] + tables[feed][:20]
        pq.write_table(
            build_arrow_table(feed, rows),
            data_dir / f"{feed}.parquet" / f"{number}.parquet",
        )

    deliver(0)
    deliver(1)
    with monkeypatch.context() as patch:
        patch.setattr(f"{job.__module__}.drain", drain_and_crash_after_the_second_write)
        with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
            job(spark, str(data_dir), out_dir, files_per_batch=1)
    deliver(2)
    result = job(spark, str(data_dir), out_dir, files_per_batch=1)
    assert_same_table(
        result, run_sql(awkward_dir, f"FROM {{{SQL_STATEMENT_BY_JOB[job]}}}")
    )


def test_claims_without_a_problem_are_accepted_whole_and_once(
    spark, sample_dir, tmp_path
):
    screening.stream_claims_screening(spark, sample_dir, str(tmp_path))
    accepted = spark.read.parquet(str(tmp_path / "claims_accepted")).drop("batch")
    clean = "SELECT DISTINCT * FROM payer_claims ANTI JOIN {claim_problems} USING (claim_id)"
    assert_same_table(accepted, run_sql(sample_dir, clean))


def write_update_batches(folder, count):
    """A feed of made-up updates, each file with one for NPI 0 and one for an NPI of its own."""
    (folder / "registry_updates.parquet").mkdir(parents=True)
    for number in range(1, count + 1):
        moment = datetime(2026, 1, number * 7 % 23 + 1, tzinfo=timezone.utc)
        common = {
            "updated_at": moment,
            "received_at": moment,
            "org_name": "OAK",
            "zip": "1",
        }
        rows = [
            {**common, "update_id": -number, "npi": "0", "entity_type": "1"},
            {**common, "update_id": number, "npi": str(number), "entity_type": "2"},
        ]
        path = folder / "registry_updates.parquet" / f"{number}.parquet"
        pq.write_table(build_arrow_table("registry_updates", rows), path)
    return str(folder)


def test_a_status_batch_sees_only_its_own_npis_and_leaves_no_scratch(
    spark, tmp_path, monkeypatch
):
    summarize = registry.status_summary
    npis = []
    files = []

    def watched(events, heavy):
        npis.append(len({row[0] for row in to_sorted_rows(events)}))
        files.extend(events.inputFiles())
        return summarize(events, heavy)

    monkeypatch.setattr(registry, "status_summary", watched)
    data_dir = write_update_batches(tmp_path / "data", 20)
    statuses = registry.stream_provider_status(
        spark, data_dir, str(tmp_path), files_per_batch=1
    )
    assert [row[1] for row in to_sorted_rows(statuses)] == [20] + [1] * 20
    assert npis == [2] * 20
    assert files and not any(exists(spark, file) for file in files)


def test_facility_batches_do_not_go_back_to_the_facility_source(
    spark, tmp_path, monkeypatch
):
    data_dir = write_update_batches(tmp_path / "data", 3)
    source = tmp_path / "data" / "facilities.parquet"
    facility = {"prvdr_num": "7", "fac_name": "Oak Inc", "zip_cd": "1"}
    pq.write_table(build_arrow_table("facilities", [facility]), source)
    pq.write_table(
        build_arrow_table("npi_registry", []), source.with_name("npi_registry.parquet")
    )

    def drain_without_the_source(*arguments):
        source.write_text("unreadable")
        feeds.drain(*arguments)

    monkeypatch.setattr(candidates, "drain", drain_without_the_source)
    found = candidates.stream_facility_candidates(
        spark, data_dir, str(tmp_path), files_per_batch=1
    )
    assert to_sorted_rows(found) == [
        (n, "7", str(n), 100.0, "new_link") for n in (1, 2, 3)
    ]
