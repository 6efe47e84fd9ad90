"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A result that feeds several consumers, or the next step of an iteration, is written as Parquet and
read back. That cuts its lineage, survives the loss of any executor, lets each consumer prune
columns, and gives the planner the table's real size.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from carespine.runtime.files import join_path, resolve_hadoop_path
from carespine.runtime.threads import parallel_map

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_FOLDER_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch subfolder: one per process, overridden by a thread's innermost `temporary_scratch` block.
_run_folder = ContextVar("run_folder", default=f"carespine-{uuid.uuid4().hex}")

# Maps each DataFrame returned by `materialize` to its scratch path.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carespine-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current run's scratch folder."""
    return join_path(
        get_checkpoint_folder(spark), _run_folder.get(), f"{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Isolate this thread's scratch tables in a temporary folder that is deleted on exit.

    Results can be read afterwards only if they were written to a caller-provided folder.
    """
    name = f"carespine-{uuid.uuid4().hex}"
    file_system, scratch_path = resolve_hadoop_path(
        spark, join_path(get_checkpoint_folder(spark), name)
    )
    file_system.mkdirs(scratch_path)
    token = _run_folder.set(name)
    try:
        yield
    finally:
        _run_folder.reset(token)
        file_system.delete(scratch_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each action.

    Otherwise shuffle files remain until JVM garbage collection and accumulate across steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(
    rows: DataFrame,
    label: str,
    reader: SparkSession | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using the `reader` session if given."""
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, compression=codec)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed.

    Only the exact DataFrame objects returned by `materialize` are affected; others are ignored.
    """
    for table in tables:
        if folder := _materialized_paths.pop(table, None):
            file_system, path = resolve_hadoop_path(table.sparkSession, folder)
            file_system.delete(path, True)


def replace_materialized(
    previous_df: DataFrame, rows: DataFrame, label: str
) -> DataFrame:
    """Materialize `rows` as the next iteration's state, then release `previous_df`."""
    materialized_df = materialize(rows, label)
    release(previous_df)
    return materialized_df


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """Materialize tables concurrently, using each keyword as a label, and return them in order."""
    spark = next(iter(tables.values())).sparkSession
    return parallel_map(spark, lambda label: materialize(tables[label], label), tables)
