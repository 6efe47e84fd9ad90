"""Line-by-line ingestion of CSV files that may contain malformed records.

Each line is validated as a separate record, so a truncated line or unbalanced quote cannot corrupt
adjacent records. Every line is either accepted or rejected with a reason. Headers are joined to the
lines as a DataFrame, so the query plan is the same for any number of files and layouts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespine.operators.joins import broadcast_if_small
from carespine.operators.partitioning import repartition_small_input
from carespine.runtime.files import FileListing, escape_glob
from carespine.runtime.scratch import materialize
from carespine.sources.layouts import ColumnMap
from carespine.sources.tables import SCHEMAS

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED_TEXT}|[^",]*+)"?,'


@dataclass(frozen=True)
class ParsedLines:
    """CSV files parsed into fields and validated line by line.

    `headers` has one row per file with a well-formed header: `file_name`, the `header` fields and
    the 1-based `positions` of the mapped columns (0 if missing). `data` has one row per data line,
    with its `fields`, the file's `positions` and a rejection `reason` (null if accepted).
    """

    column_map: ColumnMap
    headers: DataFrame
    data: DataFrame

    def records(self) -> DataFrame:
        """Return all data lines: mapped columns if accepted, otherwise `line_text` and `reason`."""
        is_rejected = F.col("reason").isNotNull()
        records_df = self.data.withColumns(
            {
                "line_text": F.when(is_rejected, F.col("line_text")),
                "values": F.when(~is_rejected, F.transform("positions", _field_at)),
            }
        )
        value_exprs = [
            f"values[{index}] AS `{column}`"
            for index, column in enumerate(self.column_map)
        ]
        return records_df.selectExpr(
            "file_name", "line_no", *value_exprs, "line_text", "reason"
        )

    def present_columns(self) -> frozenset[str]:
        """Return the mapped columns whose header appears in at least one file."""
        present_indices = (
            self.headers.select(F.posexplode("positions"))
            .filter("col > 0")
            .select("pos")
        )
        columns = list(self.column_map)
        return frozenset(
            columns[row.pos] for row in present_indices.distinct().collect()
        )


def read_lines(spark: SparkSession, files: str | FileListing) -> DataFrame:
    """Read a file, folder or glob as `file_name`, `line_no` (1-based) and `line_text`.

    Text files are identified by full path and read in parallel splits, with line numbers offset by
    the line counts of preceding splits. Parquet input is assumed to have this schema already.
    """
    listing = files if isinstance(files, FileListing) else FileListing(spark, files)
    if listing.is_parquet:
        return spark.read.schema(SCHEMAS["registry_lines"]).parquet(listing.pattern)
    lines = spark.read.text([escape_glob(path) for path in listing.paths]).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    lines = materialize(lines, "lines")
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = lines.groupBy("file_name", "split").agg(
        (running_count - F.max("serial")).alias("shift")
    )
    offsets = broadcast_if_small(materialize(offsets, "splits"))
    return lines.join(offsets, ["file_name", "split"]).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def parse_lines(lines: DataFrame, column_map: ColumnMap, required: str) -> ParsedLines:
    """Parse each line and validate it against its file's header (line 1).

    Rejection reasons are 'bad_header', 'malformed', 'field_count' and, if the `required` column
    is empty, 'missing_<required>'.
    """
    is_well_formed = F.col("line_text").rlike(_WELL_FORMED_LINE)
    fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(_FIELD_CONTENT), 1
    )
    positions = F.transform(
        F.lit(list(column_map.values())),
        lambda name: F.array_position("header", name).cast("int"),
    )
    headers = (
        lines.filter((F.col("line_no") == 1) & is_well_formed)
        .select("file_name", F.transform(fields, _unescape_quotes).alias("header"))
        .withColumns({"positions": positions, "field_count": F.size("header")})
    )
    headers = materialize(headers, "headers")

    required_field = _field_at(F.col("positions")[list(column_map).index(required)])
    rejection_reason = (
        F.when(F.col("positions").isNull(), "bad_header")
        .when(F.col("fields").isNull(), "malformed")
        .when(F.size("fields") != F.col("field_count"), "field_count")
        .when(required_field.isNull(), f"missing_{required}")
    )
    data_lines = (
        repartition_small_input(lines.filter("line_no <> 1"), ["file_name", "line_no"])
        .join(broadcast_if_small(headers.drop("header")), "file_name", "left")
        .withColumn("fields", F.when(is_well_formed, fields))
        .withColumn("reason", rejection_reason)
    )
    return ParsedLines(column_map, headers, data_lines)


def _unescape_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def _field_at(position: Column) -> Column:
    """Return the field at a 1-based position, or null if it is empty or the position is 0."""
    field = F.get("fields", position - 1)
    return F.when(field != "", _unescape_quotes(field))
