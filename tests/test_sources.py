"""Test readers and writers. All CSV inputs, including the malformed ones, are synthetic."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest

from carespine.sources.extracts import read_csv_extract, read_parquet_extract
from carespine.sources.keyed_table import MAX_PENDING_CHANGES, KeyedTable
from carespine.sources.layouts import ColumnMaps
from carespine.sources.lines import parse_lines, read_lines
from carespine.sources.sinks import write_output
from tests.support.compare import to_sorted_rows
from tests.support.sessions import configured, count_jobs

COLUMN_MAP = {"id": "ID", "name": "Name (Legal)", "zip": "Zip.Code"}
EDGE_CASE_TEXTS = [
    " a ",
    "\tb\t",
    'c "c"',
    '"',
    "d,e",
    "f\\",
    '\\"',
    "g\nh",
    "i\r\nj",
    "k\r",
    "#𠮷",
]


def write_files(folder, **contents):
    for name, text in contents.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder / "*.csv*")


def test_glob_read_maps_columns_by_each_file_header(spark, tmp_path):
    pattern = write_files(
        tmp_path,
        plain='ID,Name (Legal)\n001,"a ""b"" \\"\n002,""\n',
        swapped='\ufeff"Name (Legal)",Extra,ID,ID\r\n c ,x,003,004\r\n',
        renamed="ID,name (legal)\n005,d\n",
        **{"two lines [1]": 'ID,Name (Legal)\n006,"e\nf"\n', "empty": ""},
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"ID\n007\n"))
    df, present_columns = read_csv_extract(spark, pattern, COLUMN_MAP)
    assert present_columns == {"id", "name"}
    expected_names = {
        "001": 'a "b" \\',
        "002": None,
        "003": " c ",
        "005": None,
        "006": "e\nf",
        "007": None,
    }
    assert to_sorted_rows(df) == [(*row, None) for row in expected_names.items()]


@pytest.mark.parametrize("split_bytes", [97, 400])
def test_reads_unescaped_quotes_and_multiline_fields_across_splits(
    spark, tmp_path, split_bytes
):
    fields = [
        '5" PIPE',
        "plain",
        '""',
        '"a\nb"',
        '"\n\n"',
        '"x"",""\n9,""y"",z\n"',
        '",\n"',
    ]
    fields.append('"' + "1,2,3\n" * 90 + '"')
    choose = random.Random(0).choice
    text = "".join(
        f"{row_id},{choose(fields)},{choose(fields[:-1])}\n" for row_id in range(40)
    )
    pattern = write_files(tmp_path, mixed=f"ID,Name (Legal),Zip.Code\n{text}")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        df = read_csv_extract(spark, pattern, COLUMN_MAP).rows
    expected = [
        tuple(field or None for field in row) for row in csv.reader(io.StringIO(text))
    ]
    assert to_sorted_rows(df) == sorted(expected)
    assert len(df.inputFiles()) > 4


def test_job_count_is_independent_of_file_count(spark, tmp_path):
    def count_read_jobs(file_count):
        pattern = write_files(
            tmp_path, **{f"f{n}": f"ID\n{n}\n" for n in range(file_count)}
        )
        return count_jobs(spark, lambda: read_csv_extract(spark, pattern, COLUMN_MAP))

    assert count_read_jobs(2) == count_read_jobs(24)


@pytest.mark.parametrize("record", ["2", "2,b,c", '2,"b\n3,"c"', '2,"b\n3,c'])
def test_read_fails_on_malformed_record(spark, tmp_path, record):
    pattern = write_files(tmp_path, broken=f"ID,Other\n1,a\n{record}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv_extract(spark, pattern, COLUMN_MAP).rows.collect()


def test_parquet_read_accepts_source_or_mapped_column_names(spark, tmp_path):
    path = str(tmp_path / "source")
    spark.createDataFrame([("a", 7)], ["name", "Zip.Code"]).write.parquet(path)
    df, present_columns = read_parquet_extract(spark, path, COLUMN_MAP)
    assert (to_sorted_rows(df), present_columns) == (
        [(None, "a", "7")],
        {"name", "zip"},
    )


def test_read_fails_when_path_matches_no_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_extract(spark, str(tmp_path / "*.csv"), COLUMN_MAP)
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "absent.csv"))


def test_column_map_overrides_are_validated():
    assert (
        ColumnMaps().with_overrides({"registry": {"zip": "ZIP"}}).registry["zip"]
        == "ZIP"
    )
    with pytest.raises(ValueError, match="postcode"):
        ColumnMaps().with_overrides({"registry": {"postcode": "ZIP"}})


def test_lines_are_numbered_across_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name}{n}" * (n % 4) for n in range(1, 200)] for name in "ab"
    }
    pattern = write_files(
        tmp_path,
        a="\n".join(lines_by_file["a"]),
        b="\r\n".join(lines_by_file["b"]) + "\r\n",
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        lines = to_sorted_rows(read_lines(spark, pattern))
    expected = [
        (name, *line)
        for name in lines_by_file
        for line in enumerate(lines_by_file[name], start=1)
    ]
    assert [(Path(file).stem, *line) for file, *line in lines] == expected


def test_lines_are_validated_independently(spark, tmp_path):
    long_name = 'x""' * 30_000
    expected_by_line = {
        '"a,""b""",1': ("1", 'a,"b"', None),
        '"cut off': (None, None, "malformed"),
        "c\\,2": ("2", "c\\", None),
        'stray"quote,3': (None, None, "malformed"),
        "": (None, None, "field_count"),
        "d,4,surplus": (None, None, "field_count"),
        'e,""': (None, None, "missing_id"),
        f'"{long_name}",5': ("5", long_name.replace('""', '"'), None),
    }
    pattern = write_files(
        tmp_path, a="\n".join(["Name (Legal),ID", *expected_by_line]), b='"ID\n6'
    )
    records_df = parse_lines(
        read_lines(spark, pattern), COLUMN_MAP, required="id"
    ).records()
    actual = to_sorted_rows(
        records_df.select("file_name", "line_no", "id", "name", "reason")
    )
    assert [row[2:] for row in actual] == [
        *expected_by_line.values(),
        (None, None, "bad_header"),
    ]


def test_csv_output_round_trips_special_characters(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, text) for text in EDGE_CASE_TEXTS], "first string, last string"
    )
    assert to_sorted_rows(
        write_output(df, str(tmp_path), "odd", "csv")
    ) == to_sorted_rows(df)


def test_csv_output_writes_nulls_and_empty_strings_as_empty_fields(spark, tmp_path):
    df = spark.sql(
        "SELECT '007' AS id, '' AS empty, string(NULL) AS absent, true AS flag"
    )
    write_output(df, str(tmp_path), "table", "csv")
    (file,) = (tmp_path / "table.csv").glob("*.csv")
    assert file.read_text() == "id,empty,absent,flag\n007,,,true\n"


@pytest.mark.parametrize("foreign", ["table.csv", "table.csv/notes.txt"])
def test_output_does_not_overwrite_unrelated_files(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("keep")
    with pytest.raises(FileExistsError):
        write_output(spark.range(1), str(tmp_path), "table", "csv")
    assert (tmp_path / foreign).read_text() == "keep"


class TestKeyedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *values: spark.createDataFrame(values, "key string, value int")

    @pytest.fixture
    def table(self, spark, tmp_path, rows):
        table = KeyedTable(spark, str(tmp_path), ["key"])
        table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
        return table

    def test_upsert_replaces_or_deletes_all_rows_for_key(self, table, rows):
        original_df = table.read()
        table.upsert(rows(("a", 6), (None, 7), ("d", 8)), deleted_keys=rows(("b", 0)))
        table.upsert(rows(("d", 9), ("d", 9)), deleted_keys=rows(("a", 0)))
        assert to_sorted_rows(table.read()) == [("c", 4), ("d", 9), ("d", 9), (None, 7)]
        assert original_df.count() == 5

    def test_failed_write_preserves_previous_state(self, table, rows):
        rows_before = to_sorted_rows(table.read())
        with pytest.raises(Exception, match="disk full"):
            table.upsert(
                rows(("a", 6)).selectExpr(
                    "key", "int(raise_error('disk full')) AS value"
                )
            )
        assert to_sorted_rows(table.read()) == rows_before
        table.upsert(rows(("c", 6)))
        assert ("c", 6) in to_sorted_rows(table.read())

    def test_changes_are_compacted_into_snapshot(self, spark, table):
        for value in range(MAX_PENDING_CHANGES):
            table.upsert(spark.sql(f"SELECT 'a' AS key, {value} AS value"))
        assert len(table.superseded_parts()) == MAX_PENDING_CHANGES + 1
        assert to_sorted_rows(table.read()) == [
            ("a", value),
            ("b", 3),
            ("c", 4),
            (None, 5),
        ]
