"""Read standard CSV in parallel splits, even when quoted values contain line breaks.

Spark reads a multiline CSV file in a single task. This module first parses each line independently,
which handles nearly all files in one pass. A file is reread only if a line ends inside a quoted
value. Each of its lines then sets, toggles or preserves the quote state, and one summary row per
split propagates that state across split boundaries.
"""

import csv
import sys
from collections import deque
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from carespine.operators.joins import lookup_join
from carespine.runtime.files import escape_glob
from carespine.runtime.scratch import materialize
from carespine.runtime.settings import get_parquet_codec

# A quote opens a value only at the start of a field; elsewhere it is a literal character.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
_WELL_FORMED_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "broken"}

# Force one task per file so that each file's first lines reach the Python worker immediately.
_HEADER_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(1 << 40),
    "spark.sql.files.openCostInBytes": str(1 << 40),
    "spark.sql.files.maxPartitionNum": str((1 << 31) - 1),
}

# Stopping a read early kills the Python worker, which costs more than reading this many bytes.
_MAX_FULL_READ_BYTES = 32 << 20

_SPLIT_KEYS = ["file", "split"]

# Serialize this module with task closures so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_headers(
    spark: SparkSession, files: Sequence[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group files by header in a single job that reads only the start of each large file.

    The header is a file's first non-blank line. Files without one are omitted.
    """

    def read_first_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            yield first_batch[:1].select(["file", "text"])
            if first_batch["size"][0].as_py() <= _MAX_FULL_READ_BYTES:
                deque(batches, 0)

    lines = _read_raw_lines(_clone_session(spark, _HEADER_SETTINGS), files).filter(
        F.trim("text") != ""
    )
    files_by_header: dict[tuple[str, ...], list[str]] = {}
    for file, text in sorted(
        lines.mapInArrow(read_first_line, "file string, text string").collect()
    ):
        files_by_header.setdefault(tuple(next(csv.reader([text]))), []).append(
            unquote(file)
        )
    return files_by_header


def read_records(
    spark: SparkSession,
    files: Sequence[str],
    header: Sequence[str],
    field_positions: dict[str, int],
) -> DataFrame:
    """Read the fields in `field_positions` ({name: position}) from files that share a header.

    The result is materialized. Empty fields become null, and blank lines and repeated headers are
    skipped. Raises ValueError on a malformed record.
    """
    parsed_df = _parse_records(_read_raw_lines(spark, files), header, field_positions)
    multiline_files, bad_record = _collect_parse_issues(parsed_df)
    if multiline_files:
        assembled_df = _assemble_multiline_records(
            _read_raw_lines(spark, [unquote(file) for file in multiline_files])
        )
        parsed_df = parsed_df.filter(~F.col("file").isin(multiline_files)).union(
            _parse_records(assembled_df, header, field_positions)
        )
        _, bad_record = _collect_parse_issues(parsed_df)
    if bad_record:
        raise ValueError(
            f"MALFORMED record in {bad_record.file}: {bad_record.text or 'unclosed quote'}"
        )
    return parsed_df.select("fields.*")


def _collect_parse_issues(parsed_df: DataFrame) -> Row:
    """Return the files in which a record ends inside quotes, and a sample malformed record."""
    sample = F.struct("file", F.left("broken", F.lit(200)).alias("text"))
    issues = parsed_df.filter("opens OR broken IS NOT NULL")
    return issues.agg(
        F.collect_set(F.when(F.col("opens"), F.col("file"))), F.min(sample)
    ).first()


def _clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Clone the session with config overrides, so that concurrent jobs are unaffected."""
    cloned_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | overrides
    ).items() - cloned_session.conf.getAll.items():
        if cloned_session.conf.isModifiable(name) or not name.startswith("spark."):
            cloned_session.conf.set(name, value)
    return cloned_session


def _read_raw_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    return spark.read.text([escape_glob(file) for file in files]).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS split",
        "value AS text",
    )


def _ends_in_quotes(text: Column) -> Column:
    """Return whether `text`, parsed as the start of a record, ends inside a quoted value."""
    return text.contains('"') & text.rlike(_ENDS_IN_QUOTES)


def _parse_records(
    records: DataFrame, header: Sequence[str], field_positions: dict[str, int]
) -> DataFrame:
    """Materialize parsed `fields`, malformed text (`broken`) and unclosed-quote flags (`opens`)."""
    text = F.col("text")
    is_well_formed = F.col("well_formed")
    has_header_prefix = F.left(text, F.lit(len(header[0]) + 1)).contains(
        header[0].partition('"')[0]
    )
    is_header = has_header_prefix & (
        F.replace(text, F.lit('"')) == ",".join(header).replace('"', "")
    )
    schema = (
        "".join(f"f{position} string, " for position in range(len(header)))
        + "broken string"
    )
    fields = [
        F.col(f"all.f{position}").alias(name)
        for name, position in field_positions.items()
    ]
    parsed_df = (
        records.filter((F.trim(text) != "") & ~is_header)
        .withColumn(
            "well_formed", ~text.contains('"') | text.rlike(_WELL_FORMED_RECORD)
        )
        .withColumn(
            "all", F.from_csv(F.when(is_well_formed, text), schema, _CSV_OPTIONS)
        )
        .select(
            "file",
            (~is_well_formed & _ends_in_quotes(text)).alias("opens"),
            F.when(is_well_formed, F.col("all.broken")).otherwise(text).alias("broken"),
            F.struct(*fields).alias("fields"),
        )
    )
    return materialize(
        parsed_df, "records", codec=get_parquet_codec(records.sparkSession)
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into complete records and return the `file` and `text` of each."""
    lines = lines.withColumns(
        {
            "serial": F.monotonically_increasing_id(),
            "opens": _ends_in_quotes(F.col("text")),
            "stays_open": _ends_in_quotes(F.concat(F.lit('"'), "text")),
        }
    )
    lines = materialize(lines, "lines")
    line_to_record = materialize(
        _find_multiline_record_lines(lines.drop("text")), "spanning-lines"
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("split", "serial", "text")))[
        "text"
    ]
    multiline_records = lookup_join(lines, line_to_record, ["serial"]).groupBy(
        "file", "record"
    )
    multiline_records = multiline_records.agg(
        F.array_join(sorted_texts, "\n").alias("text")
    )
    single_line_records = lookup_join(lines, line_to_record, ["serial"], "left_anti")
    return single_line_records.select("file", "text").union(
        multiline_records.drop("record")
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return the `serial` and `record` number of each line that belongs to a multiline record."""
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("serial")
    file_window = Window.partitionBy("file").orderBy("split")
    lines = materialize(_accumulate_quote_state(lines, split_window), "quote-states")
    end_states = lines.groupBy(*_SPLIT_KEYS).agg(
        *(F.max_by(state, "serial").alias(state) for state in ("opens", "stays_open"))
    )
    start_states = _accumulate_quote_state(end_states, file_window)
    start_states = start_states.select(
        *_SPLIT_KEYS, F.lag("opens", default=False).over(file_window).alias("entered")
    )

    in_quotes = F.when(F.col("entered"), F.col("stays_open")).otherwise(F.col("opens"))
    lines = lines.join(start_states, _SPLIT_KEYS).withColumns(
        {
            "inside": in_quotes,
            "continues": F.coalesce(F.lag(in_quotes).over(split_window), "entered"),
        }
    )
    record_count = F.count_if(~F.col("continues"))
    offsets = lines.groupBy(*_SPLIT_KEYS).agg(
        (F.sum(record_count).over(file_window) - record_count).alias("earlier")
    )
    numbered_lines = lines.join(offsets, _SPLIT_KEYS)
    numbered_lines = numbered_lines.withColumn(
        "record", F.col("earlier") + record_count.over(split_window)
    )
    return numbered_lines.filter("inside OR continues").select("serial", "record")


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions (`opens`, `stays_open`) cumulatively over `window`.

    A transition with the same result from both start states resets the state to that result. From
    there, the state depends only on the parity of subsequent toggles.
    """
    is_flipped = F.count_if(F.expr("opens AND NOT stays_open")).over(window) % 2 == 1
    reset_state = F.when(F.expr("opens = stays_open"), F.expr("opens <> flipped"))
    transitions = transitions.withColumn("flipped", is_flipped)
    transitions = transitions.withColumn(
        "fixed", F.last(reset_state, ignorenulls=True).over(window)
    )
    return transitions.withColumns(
        {
            "opens": F.expr("coalesce(fixed, false) <> flipped"),
            "stays_open": F.expr("coalesce(fixed, true) <> flipped"),
        }
    ).drop("flipped", "fixed")
