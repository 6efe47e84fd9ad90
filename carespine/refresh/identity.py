"""Upsert registry updates into the identity table and report the resulting changes.

Each update is a full replacement record. The latest update for an NPI is determined by
`updated_at`, with ties broken by the highest `update_id`, regardless of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import is_active
from carespine.operators.joins import salted_join
from carespine.plans.jobs import ensure_current_build
from carespine.plans.model import ProviderModel
from carespine.plans.tables import IDENTITY_COLUMNS, identity_rows
from carespine.refresh.store import (
    RecordTable,
    get_latest_updates,
    publish,
    read_published_state,
)
from carespine.sources.tables import read_table


def registry_weekly_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_count: int = 3
) -> DataFrame:
    """Upsert batches of updates into the published identity table in arrival order.

    The table is built first if `out_dir` has no build for the current monthly registry.
    """
    out_dir = ensure_current_build(spark, data_dir, out_dir, ["dim_npi"]).out_dir
    table = RecordTable(spark, out_dir, "dim_npi")
    for batch in split_update_batches(
        read_table(spark, data_dir, "registry_updates"), batch_count
    ):
        table.merge(batch)
    publish(spark, out_dir, {"dim_npi": table.state()})
    return with_update_ids(spark, out_dir, "dim_npi")


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level diff between the monthly identity table and the latest updates."""
    model = ProviderModel(spark, data_dir)
    updated = identity_rows(get_latest_updates(model.source("registry_updates")))
    return diff_identity_fields(model.providers(), updated)


def with_update_ids(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a published table with each row's source `update_id`, null for monthly registry rows."""
    df, versions, _ = read_published_state(spark, out_dir, table)
    return salted_join(
        df, versions.drop("updated_at"), ["npi"], "left", from_files=True
    )


def split_update_batches(updates: DataFrame, batch_count: int) -> list[DataFrame]:
    """Split updates into at most `batch_count` consecutive, equal-width `received_at` intervals."""
    received_micros = F.unix_micros("received_at")
    min_micros, max_micros = updates.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if min_micros is None:
        return []
    interval = (max_micros - min_micros) // batch_count + 1
    return [
        updates.filter(
            F.col("received_at").between(
                F.timestamp_micros(F.lit(start)),
                F.timestamp_micros(F.lit(start + interval - 1)),
            )
        )
        for start in range(min_micros, max_micros + 1, interval)
    ]


def diff_identity_fields(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per changed identity field for each NPI in `new_df`, or one per added NPI."""
    fields = IDENTITY_COLUMNS[1:]
    before = old_df.select(
        "npi", F.array(*fields).alias("before"), is_active().alias("was_active")
    )
    after = new_df.select(
        "npi", F.array(*fields).alias("after"), is_active().alias("is_active")
    )
    is_added = F.col("before").isNull()
    change_type = (
        F.when(is_added, "added")
        .when(F.expr("was_active AND NOT is_active"), "deactivated")
        .when(F.expr("is_active AND NOT was_active"), "reactivated")
        .otherwise("changed")
    )
    joined = after.join(before, "npi", "left").select(
        "npi",
        F.when(is_added, F.lit(["npi"])).otherwise(F.lit(fields)).alias("column_name"),
        F.coalesce("before", F.array()).alias("old_value"),
        F.when(is_added, F.array("npi")).otherwise(F.col("after")).alias("new_value"),
        change_type.alias("change_type"),
    )
    exploded_fields = F.inline(F.arrays_zip("column_name", "old_value", "new_value"))
    return joined.select("npi", exploded_fields, "change_type").filter(
        "NOT old_value <=> new_value"
    )
