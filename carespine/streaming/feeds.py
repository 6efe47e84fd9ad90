"""Helpers for reading a table as a file stream and writing its micro-batches idempotently.

These jobs use no watermark: records may be arbitrarily late or duplicated, and none may be dropped
or double-counted. State therefore grows with the number of IDs seen and is kept on disk in RocksDB.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carespine.runtime.files import FileListing, list_child_names, join_path
from carespine.runtime.scratch import materialize, temporary_scratch
from carespine.sources.tables import SCHEMAS, empty_table, table_path

FILES_PER_BATCH = 1_000

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class BatchLog:
    """An append-only table partitioned by micro-batch. Replays overwrite their own partition."""

    def __init__(self, spark: SparkSession, out_dir: str, name: str, schema: str):
        self.spark = spark
        self.folder = join_path(out_dir, name)
        self.schema = schema

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        batch_df.write.parquet(join_path(self.folder, f"batch={batch_id}"), "overwrite")

    def read(self) -> DataFrame:
        """Return the rows of all micro-batches written so far."""
        if not list_child_names(self.spark, self.folder):
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder).drop("batch")


def read_feed(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files of a source table, oldest first, with its declared schema."""
    FileListing(spark, table_path(data_dir, table))
    # Use a glob so that the path can be either a single file or a directory.
    pattern = join_path(data_dir, f"{{{table}}}.parquet")
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep only the first row for each key, no matter how late a duplicate arrives.

    Streaming deduplication has no map-side aggregation. Exact duplicates are therefore dropped
    from each Arrow batch before the shuffle, so a heavily repeated row cannot overload one task.
    """

    def dedup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(dedup_batches, stream.schema.toNullable()).dropDuplicates(
        keys
    )


def drain(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    name: str,
    output_mode: str = "append",
) -> None:
    """Process all pending micro-batches with `write_batch`, which must be idempotent.

    Each batch is materialized first. This runs the stream's stateful operators exactly once and
    lets the writer reread the batch in the caller's session, where adaptive query execution is
    enabled. A batch's scratch tables are removed as soon as it is written.
    """
    spark = stream.sparkSession

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            write_batch(materialize(batch_df, f"{name}-batch", spark), batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", join_path(out_dir, "checkpoints", name))
        .trigger(availableNow=True)
        .foreachBatch(materialize_and_write)
    )
    with _use_rocksdb_state_store(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already set."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
