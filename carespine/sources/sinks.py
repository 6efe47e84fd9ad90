"""Write result tables to `<folder>/<table>.parquet` or `<folder>/<table>.csv`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carespine.runtime.files import list_child_names, join_path
from carespine.runtime.scratch import new_scratch_path
from carespine.runtime.settings import get_parquet_codec

# File formats written for each output format option.
FILE_FORMATS = {"csv": ("csv",), "parquet": ("parquet",), "both": ("csv", "parquet")}

# Standard CSV: a header, doubled quotes, blank fields for null and '', and no trimming.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "lineSep": "\n"}

# File name prefixes of Spark's data files and marker files.
_SPARK_OUTPUT_PREFIXES = ("part-", "_", ".")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a new path in the shared scratch space."""
    return str(out_dir) if out_dir else new_scratch_path(spark, "output")


def output_path(out_dir: str, table: str, file_format: str = "parquet") -> str:
    """Return a table's output path for the given file format."""
    return join_path(out_dir, f"{table}.{file_format}")


def require_safe_to_overwrite(
    spark: SparkSession, path: str, *extra_prefixes: str
) -> str:
    """Return `path`, raising FileExistsError if it contains anything other than previous output.

    `extra_prefixes` are additional file name prefixes to treat as previous output.
    """
    for name in list_child_names(spark, path):
        if not name.startswith(_SPARK_OUTPUT_PREFIXES + extra_prefixes):
            raise FileExistsError(
                f"will not replace {path}: {name} is not earlier output"
            )
    return path


def write_output(
    df: DataFrame, out_dir: str | None, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a table in the given format, overwriting any previous output, and read it back."""
    spark = df.sparkSession
    out_dir = resolve_output_folder(spark, out_dir)
    options = (
        CSV_WRITE_OPTIONS
        if file_format == "csv"
        else {"compression": get_parquet_codec(spark)}
    )
    path = require_safe_to_overwrite(spark, output_path(out_dir, table, file_format))
    df.write.save(path, file_format, "overwrite", **options)
    return read_output(spark, out_dir, table, file_format, df.schema)


def read_output(
    spark: SparkSession,
    out_dir: str,
    table: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table written by `write_output`. With CSV, both null and '' are read as null."""
    options = CSV_READ_OPTIONS if file_format == "csv" else {}
    return spark.read.load(
        output_path(out_dir, table, file_format), file_format, schema, **options
    )
