"""A merge-on-read Parquet table that supports upserts without a full rewrite.

The table is stored as numbered, immutable subfolders containing snapshots and change sets. Readers
only see committed subfolders, so an interrupted write leaves the previous state readable. The cost
of an upsert is proportional to the number of changed rows. Assumes a single writer.
"""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carespine.operators.screening import build_key_filter, split_by_key_filter
from carespine.runtime.files import list_child_names, exists, join_path, write_marker

# Compact into a new snapshot after this many change sets to keep reads cheap.
MAX_PENDING_CHANGES = 16

_PART_NAME = re.compile(r"\d{8}-(snapshot|changes)")
_COMMIT_MARKER = "_COMMITTED"


class KeyedTable:
    """A persisted table in which all rows with the same key are replaced or deleted together.

    If given, `base` serves as the initial snapshot without being copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: list[str],
        base: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = keys
        self.base = base

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._live_parts())

    def read(self) -> DataFrame:
        """Read the table's current state. Later writes do not affect the returned DataFrame."""
        parts, snapshot = self._live_parts(), self.base
        if parts and parts[0].endswith("snapshot"):
            snapshot = self.spark.read.parquet(parts.pop(0))
        if snapshot is None:
            raise FileNotFoundError(f"no table has been stored in {self.folder}")
        if not parts:
            return snapshot
        changes = self.spark.read.schema(
            _with_change_metadata(snapshot, 0).schema
        ).parquet(*parts)
        version_window = Window.partitionBy(*self.keys).orderBy(F.desc("_part"))
        latest_changes = changes.withColumn(
            "_age", F.rank().over(version_window)
        ).filter("_age = 1")
        changed_keys = changes.select(*self.keys)
        candidates, unaffected_df = split_by_key_filter(
            snapshot, self.keys, build_key_filter(changed_keys)
        )
        join_condition = [
            candidates[key].eqNullSafe(changed_keys[key]) for key in self.keys
        ]
        unchanged_df = unaffected_df.union(
            candidates.join(changed_keys.hint("merge"), join_condition, "left_anti")
        )
        return unchanged_df.unionByName(
            latest_changes.filter("NOT _deleted").select(*snapshot.columns)
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by committing `rows` as a new snapshot."""
        self._commit(rows, self._next_number(), "snapshot")

    def upsert(self, rows: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        """Upsert `rows` by key and delete the rows matching `deleted_keys` in a single commit."""
        parts = self._live_parts()
        if not parts and self.base is None:
            self.replace(rows)
            return
        version = self._next_number()
        changes = _with_change_metadata(rows, version)
        if deleted_keys is not None:
            tombstones = _with_change_metadata(
                deleted_keys.select(*self.keys), version, deleted=True
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, version, "changes")
        if len(parts) >= MAX_PENDING_CHANGES:
            self.replace(self.read())

    def superseded_parts(self) -> list[str]:
        """List the subfolders that new readers no longer need, for a retention job to delete."""
        live_parts = self._live_parts()
        paths = [join_path(self.folder, name) for name in self._part_names()]
        return paths[: paths.index(live_parts[0])] if live_parts else []

    def _commit(self, rows: DataFrame, version: int, part_type: str) -> None:
        path = join_path(self.folder, f"{version:08d}-{part_type}")
        rows.write.parquet(path)
        write_marker(self.spark, join_path(path, _COMMIT_MARKER), "")

    def _part_names(self) -> list[str]:
        return [
            name
            for name in list_child_names(self.spark, self.folder)
            if _PART_NAME.fullmatch(name)
        ]

    def _next_number(self) -> int:
        return 1 + max(
            (int(name.split("-")[0]) for name in self._part_names()), default=0
        )

    def _live_parts(self) -> list[str]:
        """List the latest committed snapshot, if any, and the change sets committed after it."""
        live_parts: list[str] = []
        for name in reversed(self._part_names()):
            path = join_path(self.folder, name)
            if exists(self.spark, join_path(path, _COMMIT_MARKER)):
                live_parts.insert(0, path)
                if name.endswith("snapshot"):
                    return live_parts
        return live_parts


def _with_change_metadata(
    rows: DataFrame, version: int, deleted: bool = False
) -> DataFrame:
    return rows.withColumns({"_part": F.lit(version), "_deleted": F.lit(deleted)})
