"""Incrementally rematch facilities after organizations are relocated, renamed or deactivated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.operators.joins import lookup_join, salted_join
from carespine.plans.bridge import DEFAULT_THRESHOLD, FUZZY_METHOD, bridge_ccn_npi
from carespine.plans.jobs import ensure_current_build
from carespine.plans.tables import filter_organizations
from carespine.refresh.store import (
    RecordTable,
    TableState,
    find_out_of_sync_npis,
    read_published_provenance,
    publish,
    read_published_state,
)
from carespine.runtime.scratch import materialize, materialize_all
from carespine.sources.published import read_published
from carespine.sources.tables import read_table


def refresh_facility_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the published facility links from the registry updates and return the changes.

    The identity table is also refreshed. Both are built first if `out_dir` has no build for the
    current sources.
    """
    tables = ["dim_npi", "dim_ccn", "bridge_ccn_npi"]
    out_dir = ensure_current_build(spark, data_dir, out_dir, tables).out_dir
    providers = RecordTable(spark, out_dir, "dim_npi")
    providers.merge(read_table(spark, data_dir, "registry_updates"))
    links, changes = refresh_published_links(spark, out_dir, providers.state())
    publish(spark, out_dir, {"dim_npi": providers.state(), "bridge_ccn_npi": links})
    return changes.drop("facility_name")


def refresh_published_links(
    spark: SparkSession, out_dir: str, providers: TableState
) -> tuple[TableState, DataFrame]:
    """Return the refreshed link state for `providers` and its changes from the published links."""
    links = read_published_state(spark, out_dir, "bridge_ccn_npi")
    threshold = read_published_provenance(spark, out_dir, "bridge_ccn_npi").options[
        "threshold"
    ]
    updated_npis = find_out_of_sync_npis(links.versions, providers.versions)
    facilities = read_published(spark, out_dir, "dim_ccn")
    changes = link_changes(
        links.rows, facilities, providers.rows, updated_npis, threshold
    )
    unchanged_links = lookup_join(
        links.rows, changes.select("ccn"), ["ccn"], "left_anti"
    )
    refreshed_links = unchanged_links.unionByName(get_link_upserts(changes))
    return (
        TableState(refreshed_links, providers.versions, not updated_npis.isEmpty()),
        changes,
    )


def link_changes(
    links: DataFrame,
    facilities: DataFrame,
    providers: DataFrame,
    updated_npis: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Incrementally compute the diff between `links` and a full rematch against `providers`.

    `updated_npis` lists the providers updated since `links` was computed. A link to an unchanged
    organization is already the best match among unchanged ones, so it only needs comparing with
    updated organizations. A facility is rematched against every organization in its ZIP code only
    if its linked organization was updated.
    """
    old_links = links.selectExpr("ccn", "npi AS old_npi", "match_score AS old_score")
    rematch_flags = updated_npis.selectExpr("npi AS old_npi", "true AS reopened")
    facility_links = (
        facilities.select("ccn", "name", "zip5")
        .join(salted_join(old_links, rematch_flags, ["old_npi"], "left"), "ccn", "left")
        .fillna({"reopened": False})
    )
    orgs = filter_organizations(providers).select("npi", "org_name", "zip5")
    facility_links, orgs = materialize_all(standing=facility_links, organizations=orgs)

    updated_orgs = lookup_join(orgs, updated_npis, ["npi"], "left_semi")
    rematch_zips = (
        facility_links.filter("reopened").select("zip5", "reopened").distinct()
    )
    rematch_orgs = salted_join(orgs, rematch_zips, ["zip5"])
    candidates = rematch_orgs.unionByName(
        updated_orgs.withColumn("reopened", F.lit(False))
    )
    best_matches = bridge_ccn_npi(
        facility_links, candidates, threshold, block=["zip5", "reopened"]
    )

    should_replace = F.expr(
        "reopened OR old_npi IS NULL OR match_score > old_score "
        "OR (match_score = old_score AND npi < old_npi)"
    )
    change_type = (
        F.when(F.col("old_npi").isNull(), "added")
        .when(F.col("npi").isNull(), "removed")
        .when(F.col("npi") != F.col("old_npi"), "relinked")
        .otherwise("rescored")
    )
    changes = (
        facility_links.join(best_matches, "ccn", "left")
        .filter(
            should_replace & ~F.expr("npi <=> old_npi AND match_score <=> old_score")
        )
        .select(
            "ccn",
            F.col("name").alias("facility_name"),
            change_type.alias("change_type"),
            "old_npi",
            "old_score",
            F.col("npi").alias("new_npi"),
            F.col("match_score").alias("new_score"),
        )
    )
    return materialize(changes, "link-changes")


def get_link_upserts(changes: DataFrame) -> DataFrame:
    """Convert the output of `link_changes` to the bridge rows to insert or update."""
    return changes.filter("new_npi IS NOT NULL").select(
        "ccn",
        "facility_name",
        F.col("new_npi").alias("npi"),
        F.col("new_score").alias("match_score"),
        F.lit(FUZZY_METHOD).alias("match_method"),
    )
