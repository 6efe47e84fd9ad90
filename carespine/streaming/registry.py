"""Streaming jobs that maintain tables from registry updates, which may arrive out of order."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.calendar import MICROS_PER_HOUR, week_start
from carespine.functions.fields import blank_to_null, is_active, is_organization
from carespine.operators.sequence import with_sequence_columns
from carespine.operators.skew import SkewedKeys, find_skewed_keys
from carespine.plans.jobs import ensure_current_build
from carespine.refresh.identity import with_update_ids
from carespine.refresh.store import (
    VERSION_COLUMNS,
    RecordTable,
    read_published_provenance,
    publish,
)
from carespine.runtime.files import join_path, read_marker, write_marker
from carespine.sources.keyed_table import KeyedTable
from carespine.sources.sinks import resolve_output_folder
from carespine.sources.tables import read_table
from carespine.streaming.feeds import (
    FILES_PER_BATCH,
    drain,
    read_feed,
    deduplicate_stream,
)

# Deliveries are weekly, so an update delayed by more than eight days has missed one.
LATE_AFTER_HOURS = 192

# Number of salt buckets (state rows) for the events of a skewed NPI.
HISTORY_PARTS = 256


def stream_taxonomy_bridge_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert into the taxonomy bridge table, replacing all rows of each updated provider.

    Each micro-batch is merged durably, and the table is published after the last one. The
    checkpoint is scoped to the table's build, so a rebuild replays the feed from the beginning.
    """
    name = "bridge_npi_taxonomy"
    out_dir = ensure_current_build(spark, data_dir, out_dir, [name]).out_dir
    bridge = RecordTable(spark, out_dir, name)
    checkpoint = (
        f"taxonomy_bridge-{read_published_provenance(spark, out_dir, name).run_id}"
    )
    updates = read_feed(spark, data_dir, "registry_updates", files_per_batch)
    drain(updates, lambda df, _: bridge.merge(df), out_dir, checkpoint)
    publish(spark, out_dir, {name: bridge.state()})
    return with_update_ids(spark, out_dir, name)


def stream_provider_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each NPI's deactivations and reactivations in the `provider_status` table.

    A late update can split any earlier status interval. The stream therefore keeps each NPI's
    events in keyed state, and each micro-batch emits histories only for the NPIs it updates.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    statuses = KeyedTable(spark, join_path(out_dir, "provider_status"), ["npi"])
    feed = read_feed(spark, data_dir, "registry_updates", files_per_batch)
    skewed = _track_skewed_keys(
        read_table(spark, data_dir, "registry_updates"), statuses.folder
    )

    def upsert_statuses(histories: DataFrame, _: int) -> None:
        events = histories.select("npi", F.inline("events")).distinct()
        statuses.upsert(status_summary(events, skewed))

    drain(
        status_histories(feed, skewed),
        upsert_statuses,
        out_dir,
        "status_histories",
        "update",
    )
    return statuses.read()


def stream_weekly_update_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count updates per week and state, upserting corrected counts when late updates arrive."""
    out_dir = resolve_output_folder(spark, out_dir)
    target = KeyedTable(
        spark, join_path(out_dir, "weekly_update_counts"), ["week_start", "state"]
    )
    counts = weekly_counts(
        read_feed(spark, data_dir, "registry_updates", files_per_batch)
    )
    drain(counts, lambda df, _: target.upsert(df), out_dir, "weekly_counts", "update")
    return target.read()


def status_histories(updates: DataFrame, heavy: SkewedKeys) -> DataFrame:
    """Collect each NPI's distinct status `events`, salting the skewed NPIs in `heavy`.

    An update adds its event to one salt bucket and a null to the NPI's other buckets, so that
    update mode emits the full history.
    """
    num_buckets = F.when(heavy.contains(["npi"]), heavy.parts).otherwise(1)
    event = F.struct(*VERSION_COLUMNS, is_active().alias("active"))
    bucket_event = F.when(
        F.pmod(F.xxhash64("update_id"), num_buckets) == F.col("part"), event
    )
    salted = updates.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.groupBy("npi", "part").agg(
        F.collect_set(bucket_event).alias("events")
    )


def status_summary(events: DataFrame, heavy: SkewedKeys | None = None) -> DataFrame:
    """Compute each NPI's current status and transition counts from deduplicated status events."""
    status_changed = F.expr("NOT previous <=> active")
    return (
        with_sequence_columns(events, ["npi"], VERSION_COLUMNS, F.col("active"), heavy)
        .groupBy("npi")
        .agg(
            F.count("*").alias("update_count"),
            F.max_by("active", "position").alias("is_active"),
            F.max(F.when(status_changed, F.col("updated_at"))).alias("status_since"),
            F.count_if(status_changed & ~F.col("active")).alias("deactivation_count"),
            F.count_if(F.expr("active AND NOT previous")).alias("reactivation_count"),
        )
    )


def weekly_counts(updates: DataFrame) -> DataFrame:
    """Count updates, distinct NPIs, organization updates and late arrivals per week and state.

    Streaming does not support exact distinct counts. Each update is instead unpivoted into one row
    keyed by update ID and one keyed by NPI, so that a single deduplication handles both.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("updated_at")
    unpivoted = updates.select(
        week_start("updated_at").alias("week_start"),
        blank_to_null("state"),
        is_organization().alias("by_organization"),
        (delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias("is_late"),
        F.expr("stack(2, true, string(update_id), false, npi) AS (is_update, fact)"),
    )
    return (
        deduplicate_stream(unpivoted, ["week_start", "state", "is_update", "fact"])
        .groupBy("week_start", "state")
        .agg(
            F.expr("count_if(is_update) AS update_count"),
            F.expr("count_if(NOT is_update) AS npi_count"),
            F.expr("count_if(is_update AND by_organization) AS org_update_count"),
            F.expr("count_if(is_update AND is_late) AS late_count"),
        )
    )


def _track_skewed_keys(updates: DataFrame, table_dir: str) -> SkewedKeys:
    """Record and return NPIs skewed in this or any earlier run, as their state must stay salted."""
    spark = updates.sparkSession
    marker_path = join_path(table_dir, "_HEAVY_NPIS")
    previous_hashes = json.loads(read_marker(spark, marker_path) or "[]")
    hashes = sorted({*previous_hashes, *find_skewed_keys(updates, ["npi"]).hashes})
    if hashes != previous_hashes:
        write_marker(spark, marker_path, json.dumps(hashes))
    return SkewedKeys(tuple(hashes), HISTORY_PARTS)
