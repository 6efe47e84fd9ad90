"""Streaming record linkage between organization updates and facilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import zip5
from carespine.plans.bridge import (
    DEFAULT_THRESHOLD,
    PreparedFacilities,
    match_records,
    prepare_facilities,
)
from carespine.plans.model import ProviderModel
from carespine.plans.tables import filter_organizations
from carespine.sources.sinks import resolve_output_folder
from carespine.streaming.feeds import (
    FILES_PER_BATCH,
    BatchLog,
    drain,
    read_feed,
    deduplicate_stream,
)

FINDINGS_SCHEMA = (
    "update_id bigint, ccn string, npi string, match_score double, finding string"
)


def stream_facility_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each organization update that matches a facility to the `link_findings` table."""
    model = ProviderModel(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    findings = BatchLog(spark, out_dir, "link_findings", FINDINGS_SCHEMA)
    targets = prepare_linked_facilities(
        model.facilities(), model.stored_facility_links()
    )

    def append_findings(batch_df: DataFrame, batch_id: int) -> None:
        findings.append(link_findings(batch_df, targets), batch_id)

    feed = filter_organizations(
        read_feed(spark, data_dir, "registry_updates", files_per_batch)
    )
    updates = feed.select("update_id", "npi", "org_name", zip5("zip").alias("zip5"))
    drain(
        deduplicate_stream(updates, ["update_id"]),
        append_findings,
        out_dir,
        "link_findings",
    )
    return findings.read()


def prepare_linked_facilities(
    facilities: DataFrame, links: DataFrame
) -> PreparedFacilities:
    """Join facilities to their current links and prepare them for reuse across micro-batches."""
    current = links.selectExpr(
        "ccn", "npi AS linked_npi", "match_score AS linked_score"
    )
    return prepare_facilities(
        facilities.select("ccn", "name", "zip5").join(current, "ccn", "left")
    )


def link_findings(
    updates: DataFrame,
    targets: PreparedFacilities,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Match updates to facilities and classify each match against the facility's current link."""
    finding = (
        F.when(F.col("linked_npi").isNull(), "new_link")
        .when(F.col("linked_npi") == F.col("npi"), "same_npi")
        .when(F.col("match_score") > F.col("linked_score"), "better")
        .otherwise("rival")
    )
    return match_records(targets, updates, threshold).select(
        "update_id", "ccn", "npi", "match_score", finding.alias("finding")
    )
