"""Tests for the file-based build, using six synthetic providers and three facilities."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest

from carespine.billing.groups import facility_clinician_roster
from carespine.cli import main
from carespine.plans.build import FINGERPRINT_FILE, TABLES, run_build
from carespine.plans.inputs import BuildOptions, SourcePaths
from carespine.plans.jobs import (
    build_bridge_npi_taxonomy,
    build_master,
    build_master_from_monthly_files,
)
from carespine.plans.model import ProviderModel
from carespine.plans.publishing import report_oversized_tables, write_sheet_extracts
from carespine.quality.validation import validate_sources
from carespine.sources.layouts import FACILITY_HEADERS, ColumnMaps
from carespine.sources.sinks import read_output
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_table, to_sorted_rows, run_sql
from tests.support.folders import write_csv, write_data_folder

HOSPITAL = "1700000001"
REHAB = "1700000002"
PRACTICE = "1700000010"
STONE = "1700000020"
NG = "1700000021"
DIAZ = "1700000030"
PRACTICE_NAME = "Lakeside Cardiology Group LLC"
HOSPITAL_FACILITY = "RIVERSIDE REGIONAL HOSPITAL INC"

EXAMPLE_SOURCES = {
    "registry": (
        "npi entity_type org_name first_name last_name zip "
        "taxonomy_code_1 taxonomy_switch_1 taxonomy_code_2 taxonomy_switch_2",
        (
            HOSPITAL,
            "2",
            "Riverside Regional Hospital",
            "",
            "",
            "606010000",
            "282N00000X",
            "Y",
        ),
        (
            REHAB,
            "2",
            "Riverside Regional Hospital Rehab Unit",
            "",
            "",
            "60601",
            "283X00000X",
            "Y",
        ),
        (PRACTICE, "2", PRACTICE_NAME, "", "", "606020000", "207RC0000X", "Y"),
        (
            STONE,
            "1",
            "",
            "Anna",
            "Stone",
            "606020000",
            "207RC0000X",
            "Y",
            "207RI0011X",
            "N",
        ),
        (NG, "1", "", "Ben", "Ng", "606020000", "207RC0000X", "Y"),
        (DIAZ, "1", "", "Carol", "Diaz", "616020000", "207Q00000X", "Y"),
    ),
    "enrollments": (
        "npi enrlmt_id org_name first_name last_name",
        (PRACTICE, "O10", PRACTICE_NAME),
        (STONE, "I20", "", "Anna", "Stone"),
        (NG, "I21", "", "Ben", "Ng"),
        (DIAZ, "I30", "", "Carol", "Diaz"),
    ),
    "reassignments": (
        "reasgn_bnft_enrlmt_id rcv_bnft_enrlmt_id",
        ("I20", "O10"),
        ("I21", "O10"),
    ),
    "facilities": (
        "prvdr_num fac_name zip_cd",
        ("140123", HOSPITAL_FACILITY, "60601"),
        ("14T123", "RIVERSIDE REGIONAL HOSP REHABILITATION UNIT", "60601"),
        ("140999", "ORPHAN COUNTY MEDICAL CENTER", "62700"),
    ),
}


def write_example_sources(folder, column_maps=None):
    paths = {}
    for source, (columns, *rows) in EXAMPLE_SOURCES.items():
        records = [dict(zip(columns.split(), row)) for row in rows]
        headers = getattr(column_maps or ColumnMaps(), source)
        paths[source] = write_csv(folder / f"{source}.csv", headers, records)
    return SourcePaths(**paths)


def read_csv_rows(folder):
    rows = []
    for file in sorted(Path(folder).glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    return run_build(spark, write_example_sources(folder), str(folder / "out"))


def test_build_produces_expected_master_rows(example):
    master_df = example.tables["master"]
    practice_billing = (PRACTICE, PRACTICE_NAME, 1, "", 0)
    no_billing = ("", "", 0, "", 0)
    assert to_sorted_rows(master_df.select("npi", *master_df.columns[15:])) == [
        (HOSPITAL, "282N00000X*", 1, *no_billing, "140123", HOSPITAL_FACILITY, "100.0"),
        (REHAB, "283X00000X*", 1, *no_billing, "", "", ""),
        (PRACTICE, "207RC0000X*", 1, "", "", 0, f"{STONE}; {NG}", 2, "", "", ""),
        (STONE, "207RC0000X*; 207RI0011X", 2, *practice_billing, "", "", ""),
        (NG, "207RC0000X*", 1, *practice_billing, "", "", ""),
        (DIAZ, "207Q00000X*", 1, *no_billing, "", "", ""),
    ]


def test_build_produces_expected_dimension_and_relationship_tables(example):
    tables = {name: to_sorted_rows(df) for name, df in example.tables.items()}
    organization = ("2", "Organization (Type 2)")
    individual = ("1", "Individual (Type 1)")
    expected_providers = [
        (
            HOSPITAL,
            *organization,
            "Riverside Regional Hospital",
            "",
            "60601",
            "282N00000X",
        ),
        (
            REHAB,
            *organization,
            "Riverside Regional Hospital Rehab Unit",
            "",
            "60601",
            "283X00000X",
        ),
        (PRACTICE, *organization, PRACTICE_NAME, "", "60602", "207RC0000X"),
        (STONE, *individual, None, "Anna Stone", "60602", "207RC0000X"),
        (NG, *individual, None, "Ben Ng", "60602", "207RC0000X"),
        (DIAZ, *individual, None, "Carol Diaz", "61602", "207Q00000X"),
    ]
    assert [row[:5] + row[12:14] for row in tables["dim_npi"]] == expected_providers
    assert {row[14] for row in tables["dim_npi"]} == {"suppressed_unavail"}
    assert [row[:15] for row in tables["master"]] == tables["dim_npi"]
    primary_rows = [(row[0], row[-1], True, 1) for row in expected_providers]
    assert tables["bridge_npi_taxonomy"] == sorted(
        [*primary_rows, (STONE, "207RI0011X", False, 2)]
    )
    assert tables["rel_reassignment"] == [
        (STONE, "Anna Stone", "I20", PRACTICE, PRACTICE_NAME, "O10"),
        (NG, "Ben Ng", "I21", PRACTICE, PRACTICE_NAME, "O10"),
    ]
    assert tables["dim_ccn"] == [
        (ccn, name, None, None, None, zip_code, zip_code, None)
        for ccn, name, zip_code in sorted(EXAMPLE_SOURCES["facilities"][1:])
    ]
    expected_link = ("140123", HOSPITAL_FACILITY, HOSPITAL, 100.0, "name+zip5_fuzzy")
    assert tables["bridge_ccn_npi"] == [expected_link]


def test_build_defaults_to_csv_and_preserves_coverage_report_order(example):
    output_names = {path.name for path in Path(example.out_dir).glob("[!_]*")}
    assert output_names == {f"{table}.csv" for table in TABLES}
    report = read_csv_rows(Path(example.out_dir, "coverage_report.csv"))
    assert [row["value"] for row in report[:10]] == "6 3 3 0 6 7 2 3 1 2".split()
    assert [row["metric"][:4] for row in report[10:]] == ["GAP_", "GAP_"]


def test_reports_tables_exceeding_sheet_row_limit(example):
    assert report_oversized_tables(example) == {}
    expected_row_counts = {"bridge_npi_taxonomy": 7, "coverage_report": 12}
    assert report_oversized_tables(example, sheet_rows=7) == expected_row_counts


def test_build_fails_before_writing_when_source_path_matches_no_files(spark, tmp_path):
    sources = replace(
        write_example_sources(tmp_path), reassignments=str(tmp_path / "absent*.csv")
    )
    with pytest.raises(FileNotFoundError, match="absent"):
        run_build(spark, sources, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_resume_rebuilds_only_incomplete_or_stale_tables(spark, tmp_path):
    sources = write_example_sources(tmp_path)
    out = tmp_path / "out"

    def rebuilt(**options):
        build = run_build(
            spark, sources, str(out), BuildOptions("both", **options), resume=True
        )
        assert len(read_csv_rows(out / "rel_reassignment.csv")) == 2
        return set(TABLES) - build.reused

    assert rebuilt() == set(TABLES)
    original_files = sorted((out / "dim_npi.parquet").iterdir())

    (out / "rel_reassignment.csv" / FINGERPRINT_FILE).unlink()
    (out / "rel_reassignment.csv" / "part-torn.csv").write_text("ind_npi\n17")
    assert rebuilt() == {"rel_reassignment"}

    assert rebuilt(threshold=80) == {"bridge_ccn_npi", "master", "coverage_report"}
    assert len(read_csv_rows(out / "bridge_ccn_npi.csv")) == 2

    write_csv(Path(sources.facilities), FACILITY_HEADERS, [])
    assert rebuilt(threshold=80) == {
        "dim_ccn",
        "bridge_ccn_npi",
        "master",
        "coverage_report",
    }
    assert read_csv_rows(out / "bridge_ccn_npi.csv") == []
    assert sorted((out / "dim_npi.parquet").iterdir()) == original_files


def test_jobs_reuse_build_in_data_dir_until_source_changes(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, **generate_edge_case_tables())
    build_master(spark, data_dir, out_dir=data_dir)
    model = ProviderModel(spark, data_dir)

    def reads_from(df, table_name):
        return all(f"/{table_name}.parquet" in file for file in df.inputFiles())

    assert reads_from(model.stored_facility_links(), "bridge_ccn_npi")
    roster_df = facility_clinician_roster(spark, data_dir)
    assert_same_table(roster_df, run_sql(data_dir, "FROM {facility_clinician_roster}"))

    (tmp_path / "facilities.parquet").touch()
    assert reads_from(model.facilities(), "facilities") and reads_from(
        model.organizations(), "dim_npi"
    )
    assert not reads_from(model.stored_facility_links(), "bridge_ccn_npi")


def test_cli_builds_with_renamed_header_and_no_reassignments(spark, tmp_path, capsys):
    overrides = {"facilities": {"fac_name": "Facility Name"}}
    out = str(tmp_path / "out")
    sources = write_example_sources(tmp_path, ColumnMaps().with_overrides(overrides))
    (tmp_path / "map.json").write_text(json.dumps(overrides))
    main(
        f"build --registry {sources.registry} --facilities {sources.facilities} --out {out} "
        f"--column-map {tmp_path}/map.json --format parquet --trusted-unique".split()
    )
    assert "ccn_npi_bridged" in capsys.readouterr().out
    expected_link = ("140123", HOSPITAL_FACILITY, HOSPITAL, 100.0, "name+zip5_fuzzy")
    assert to_sorted_rows(read_output(spark, out, "bridge_ccn_npi")) == [expected_link]
    result_df = read_output(spark, out, "rel_reassignment")
    assert (
        result_df.isEmpty()
        and [dtype for _, dtype in result_df.dtypes] == ["string"] * 6
    )


def test_cli_runs_job_with_parameters(spark, awkward_dir, tmp_path):
    command = (
        f"run top_specialties_by_zip --data {awkward_dir} --out {tmp_path} --format csv"
    )
    main([*command.split(), "--set", "places=1"])
    rows = read_csv_rows(tmp_path / "top_specialties_by_zip_result.csv")
    assert {row["place"] for row in rows} == {"1"}
    with pytest.raises(SystemExit, match="takes places"):
        main([*command.split(), "--set", "colour=red"])


def test_monthly_files_and_registry_lines_build_same_master(
    spark, sample_dir, tmp_path
):
    query = "SELECT file_name, list(line_text ORDER BY line_no) FROM registry_lines GROUP BY 1"
    input_count = 0
    for file_name, lines in to_sorted_rows(run_sql(sample_dir, query)):
        (tmp_path / file_name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        input_count += len(lines) - 1
    out = str(tmp_path / "out")
    master_df = build_master_from_monthly_files(
        spark, sample_dir, out, str(tmp_path / "*.csv")
    )
    assert_same_table(
        master_df, run_sql(sample_dir, "FROM {master_from_monthly_files}")
    )
    quarantined_count = read_output(spark, out, "registry_quarantine").dropna().count()
    assert (
        0
        < quarantined_count
        == input_count - read_output(spark, out, "registry_rows").count()
    )


def test_taxonomy_output_is_sorted_by_npi_and_slot(
    spark, awkward_dir, tmp_path, any_scale
):
    build_bridge_npi_taxonomy(spark, awkward_dir, str(tmp_path))
    files = sorted((tmp_path / "bridge_npi_taxonomy.parquet").glob("*.parquet"))
    keys = [
        (row.npi, row.slot)
        for file in files
        for row in spark.read.load(str(file)).collect()
    ]
    assert keys and keys == sorted(keys)


def test_each_extract_is_one_sorted_file_within_row_limit(spark, tmp_path, any_scale):
    npis_by_state = {
        "NY": [f"{i:02d}" for i in range(25)],
        "ny": ["90"],
        None: ["91", "92"],
    }
    rows = [
        (npi, state)
        for state in npis_by_state
        for npi in reversed(npis_by_state[state])
    ]
    master_df = spark.createDataFrame(rows, "npi string, state string")
    assert to_sorted_rows(
        write_sheet_extracts(master_df, str(tmp_path), row_limit=10)
    ) == [
        ("NY", 1, 10, "00", "09"),
        ("NY", 2, 10, "10", "19"),
        ("NY", 3, 5, "20", "24"),
        ("ny", 1, 1, "90", "90"),
        (None, 1, 2, "91", "92"),
    ]
    assert len(list(tmp_path.glob("extracts.csv/*/*/*.csv"))) == 5
    second_extract = read_csv_rows(tmp_path / "extracts.csv/region=NY/extract_no=2")
    assert second_extract == [
        {"npi": npi, "state": "NY"} for npi in npis_by_state["NY"][10:20]
    ]


def test_invalid_rows_are_quarantined_with_failed_rules(spark, awkward_dir, tmp_path):
    validate_sources(spark, awkward_dir, str(tmp_path))
    quarantine_df = read_output(spark, str(tmp_path), "facilities_quarantine")
    short_ccn_df = quarantine_df.filter("length(prvdr_num) < 6")
    expected = run_sql(awkward_dir, "FROM facilities WHERE length(prvdr_num) < 6")
    assert_same_table(short_ccn_df.drop("failed_rules"), expected)
    assert expected.num_rows and all(
        "ccn_format" in r.failed_rules for r in short_ccn_df.collect()
    )
