"""Read published tables and replace multiple tables in a single commit.

A published table is plain Parquet in `<folder>/<table>.parquet`, readable by any tool. New versions
are staged under `_revisions`; once all are complete, the revision is committed and they are moved
into place. A failure before the commit leaves the published tables unchanged. If the moves are
interrupted, `read_published` reads the remaining tables from staging, and the next writer
completes the moves.

Previous versions remain in the revision's `replaced` folder for rollback, or for a retention job
to delete. Assumes a single writer.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from carespine.runtime.files import (
    list_child_names,
    exists,
    join_path,
    get_modified_time_ms,
    move,
    write_marker,
)
from carespine.sources.sinks import output_path

# Downstream tables are computed from Parquet, so CSV-only builds keep a Parquet copy here.
WORK_FOLDER = "_work"

# Completion marker, written to a table's folder last.
FINGERPRINT_FILE = "_FINGERPRINT"

_REVISIONS_FOLDER = "_revisions"
_COMMITTED = "_COMMITTED"


def find_published_path(spark: SparkSession, out_dir: str, table: str) -> str | None:
    """Return the path of a table's current Parquet copy, or None if it is not published.

    Builds in different formats can leave two copies in a folder; the most recent one is used.
    """
    revision = _find_committed_revision(spark, out_dir)
    if revision and exists(
        spark, staged_path := output_path(join_path(revision, "new"), table)
    ):
        return staged_path
    paths = [
        output_path(folder, table)
        for folder in (out_dir, join_path(out_dir, WORK_FOLDER))
    ]

    def get_completion_time(path: str) -> int:
        return get_modified_time_ms(spark, join_path(path, FINGERPRINT_FILE))

    return max(
        (path for path in paths if exists(spark, path)),
        key=get_completion_time,
        default=None,
    )


def require_published_path(spark: SparkSession, out_dir: str, table: str) -> str:
    """Like `find_published_path`, but raise FileNotFoundError if the table is not published."""
    if path := find_published_path(spark, out_dir, table):
        return path
    raise FileNotFoundError(f"the table {table} is not published in {out_dir}")


def read_published(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a table as of the latest build or refresh."""
    return spark.read.parquet(require_published_path(spark, out_dir, table))


@contextmanager
def new_revision(spark: SparkSession, out_dir: str) -> Iterator[str]:
    """Yield a staging folder and publish the tables written to it if the block succeeds."""
    finalize_revision(spark, out_dir)
    revisions_dir = join_path(out_dir, _REVISIONS_FOLDER)
    revision_number = 1 + max(map(int, _list_revisions(spark, out_dir)), default=0)
    revision = join_path(revisions_dir, f"{revision_number:08d}")
    yield join_path(revision, "new")
    if exists(spark, revision):
        write_marker(spark, join_path(revision, _COMMITTED), "")
        finalize_revision(spark, out_dir)


def finalize_revision(spark: SparkSession, out_dir: str) -> None:
    """Move the last committed revision's staged tables into place. Call this before writing."""
    revision = _find_committed_revision(spark, out_dir)
    for name in list_child_names(spark, join_path(revision, "new")) if revision else []:
        if exists(spark, join_path(out_dir, name)):
            move(spark, join_path(out_dir, name), join_path(revision, "replaced", name))
        move(spark, join_path(revision, "new", name), join_path(out_dir, name))


def _list_revisions(spark: SparkSession, out_dir: str) -> list[str]:
    return [
        name
        for name in list_child_names(spark, join_path(out_dir, _REVISIONS_FOLDER))
        if name.isdigit()
    ]


def _find_committed_revision(spark: SparkSession, out_dir: str) -> str | None:
    """Return the latest revision's path if committed. Earlier ones were finalized or abandoned."""
    for name in _list_revisions(spark, out_dir)[-1:]:
        if exists(spark, join_path(out_dir, _REVISIONS_FOLDER, name, _COMMITTED)):
            return join_path(out_dir, _REVISIONS_FOLDER, name)
    return None
