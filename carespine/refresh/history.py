"""Provider history (SCD Type 2) and point-in-time joins of claims by service date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.billing.claims import deduplicate_claims
from carespine.functions.calendar import utc_day_ceil
from carespine.operators.dedup import deduplicate_by_key
from carespine.operators.joins import salted_join
from carespine.operators.sequence import with_sequence_columns
from carespine.operators.skew import find_skewed_keys, find_skewed_values
from carespine.plans.model import ProviderModel
from carespine.plans.tables import identity_rows
from carespine.runtime.scratch import materialize
from carespine.sources.sinks import write_output
from carespine.sources.tables import read_table

TRACKED_COLUMNS = (
    "entity_type org_name individual_name addr1 state zip5 primary_taxonomy".split()
)

# For each provider role on a claim, the history columns to join and their output names.
CLAIM_ROLES = {
    "billing_npi": {
        "version_no": "billing_version_no",
        "org_name": "billing_org_name",
        "addr1": "billing_addr1",
    },
    "rendering_npi": {
        "version_no": "rendering_version_no",
        "state": "rendering_state",
        "primary_taxonomy": "rendering_taxonomy",
    },
}


def provider_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the version history of each provider's type, name, address and primary taxonomy."""
    return write_output(
        _load_provider_history(spark, data_dir), out_dir, "provider_history"
    )


def claims_provider_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each claim with its billing and rendering provider details as of the service date."""
    history = materialize(_load_provider_history(spark, data_dir), "provider-history")
    return join_claims_to_provider_versions(
        read_table(spark, data_dir, "payer_claims"), history
    )


def build_provider_versions(providers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions per NPI, collapsing consecutive records with equal tracked columns.

    The identity table supplies the initial record, with a null `valid_from`. Updates with the same
    NPI and timestamp are deduplicated, keeping the highest `update_id`. `valid_to` is exclusive.
    """
    changes = deduplicate_by_key(updates, ["npi", "updated_at"], [F.desc("update_id")])
    records = providers.unionByName(
        identity_rows(changes, "updated_at"), allowMissingColumns=True
    ).select(
        "npi",
        F.col("updated_at").alias("valid_from"),
        F.struct(*TRACKED_COLUMNS).alias("record"),
    )
    skewed_keys = find_skewed_keys(updates, ["npi"])
    order_by = [F.asc_nulls_first("valid_from")]
    if skewed_keys:
        # Skewed and non-skewed NPIs are sequenced separately, which reads the records repeatedly.
        records = materialize(records, "provider-records")
    versions = (
        with_sequence_columns(records, ["npi"], order_by, F.col("record"), skewed_keys)
        .filter("NOT previous <=> record")
        .select(*records.columns)
    )
    return with_sequence_columns(
        versions, ["npi"], order_by, F.col("valid_from"), skewed_keys
    ).selectExpr(
        "npi",
        "int(position) AS version_no",
        "valid_from",
        "following AS valid_to",
        "record.*",
    )


def join_claims_to_provider_versions(
    claims: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one row per claim with the provider versions valid at 00:00 UTC on its `service_date`.

    Versions that do not span a midnight can never match and are filtered out first. This limits
    the join to at most one version per provider per day, regardless of update frequency.
    """
    daily_versions = history.withColumns(
        {"first_day": utc_day_ceil("valid_from"), "end_day": utc_day_ceil("valid_to")}
    ).filter("npi <> '' AND (first_day < end_day) IS NOT FALSE")
    is_effective = F.expr(
        "day IS NOT NULL AND (first_day <= day) IS NOT FALSE AND (day < end_day) IS NOT FALSE"
    )
    skewed_keys = find_skewed_values(*[claims.select(role) for role in CLAIM_ROLES])
    enriched = deduplicate_claims(claims, "service_date", *CLAIM_ROLES)
    enriched = enriched.withColumn("day", F.unix_date("service_date"))
    for role, column_map in CLAIM_ROLES.items():
        versions = daily_versions.select("npi", "first_day", "end_day", *column_map)
        versions = versions.withColumnsRenamed({"npi": role, **column_map})
        enriched = salted_join(
            enriched, versions, [role], "left", is_effective, skewed_keys
        )
        enriched = enriched.drop(role, "first_day", "end_day")
    return enriched.drop("service_date", "day")


def _load_provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    model = ProviderModel(spark, data_dir)
    return build_provider_versions(
        model.providers("primary_taxonomy"), model.source("registry_updates")
    )
