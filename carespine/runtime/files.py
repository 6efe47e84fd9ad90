"""File listing and marker file utilities for any Hadoop-compatible file system."""

import json
import re
from typing import Any
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Listings up to this size are fingerprinted on the driver; larger ones use a Spark job.
_SMALL_LISTING_THRESHOLD = 32


class FileListing:
    """Data files that Spark lists for a path or glob. Raises FileNotFoundError if none match."""

    def __init__(self, spark: SparkSession, pattern: str):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        not_found_error = FileNotFoundError(f"no file matches {pattern}")
        try:
            self._files = reader.load(pattern)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise not_found_error from None
            raise
        self.pattern, self.paths = pattern, sorted(_get_input_paths(self._files))
        if not self.paths:
            raise not_found_error

    @property
    def is_parquet(self) -> bool:
        """Whether the pattern or every listed file has a `.parquet` extension."""
        has_parquet_suffix = self.pattern.rstrip("/").endswith(".parquet")
        return has_parquet_suffix or all(
            path.endswith(".parquet") for path in self.paths
        )

    def fingerprint(self) -> list[object]:
        """Fingerprint the files by path, size and modification time, without reading their data."""
        if len(self.paths) <= _SMALL_LISTING_THRESHOLD:
            statuses = {
                path: _get_file_status(self._files.sparkSession, path)
                for path in self.paths
            }
            return [
                (path, s.getLen(), s.getModificationTime())
                for path, s in statuses.items()
            ]
        hashes = [
            F.xxhash64(F.lit(seed), "path", "length", "modificationTime")
            for seed in (0, 1)
        ]
        return list(self._files.agg(*map(F.bit_xor, hashes)).collect()[0])


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or [] if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_modified_time_ms(spark: SparkSession, location: str) -> int:
    """Return a file's modification time in epoch milliseconds, or 0 if it does not exist."""
    return (
        _get_file_status(spark, location).getModificationTime()
        if exists(spark, location)
        else 0
    )


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small marker file, or None if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small marker file."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    (file_system, src), (_, dst) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    file_system.mkdirs(dst.getParent())
    if file_system.exists(dst) or not file_system.rename(src, dst):
        raise OSError(f"cannot move {source} to {target}")


def is_input_smaller_than(df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether `df` is backed by files whose total size is below `threshold_bytes`."""
    paths, total_bytes = _get_input_paths(df), 0
    for location in paths:
        total_bytes += _get_file_status(df.sparkSession, location).getLen()
        if total_bytes >= threshold_bytes:
            return False
    return bool(paths)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_file_status(spark: SparkSession, location: str) -> Any:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path)


def _get_input_paths(df: DataFrame) -> list[str]:
    """Fetch `inputFiles` from the JVM as one JSON string to avoid a Py4J call per file."""
    mapper = getattr(
        df.sparkSession._jvm, "com.fasterxml.jackson.databind.ObjectMapper"
    )()
    return [
        unquote(uri)
        for uri in json.loads(mapper.writeValueAsString(df._jdf.inputFiles()))
    ]
