"""Billing relationships derived from payer claims, which public data does not capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import is_non_empty
from carespine.plans.model import ProviderModel
from carespine.sources.tables import read_table

# Directed (source, target) pairs of provider roles on a claim.
RELATIONS = (
    ("rendering", "billing"),
    ("attending", "billing"),
    ("rendering", "attending"),
)

MONEY = "decimal(22,2)"


def claim_level_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rendering, attending and billing relationships from the claims."""
    return aggregate_claim_relations(read_table(spark, data_dir, "payer_claims"))


def reassignment_proxy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each organization's reassignments with its actual billing activity."""
    model = ProviderModel(spark, data_dir)
    return compare_membership_to_billing(
        model.billing_links(), model.source("payer_claims")
    )


def deduplicate_claims(claims: DataFrame, *columns: str) -> DataFrame:
    """Select distinct rows of `claim_id` and `columns`. Redelivered claims are exact duplicates."""
    return claims.select("claim_id", *columns).distinct()


def aggregate_claim_relations(claims: DataFrame) -> DataFrame:
    """Aggregate claim count, total paid and service date range by relation and NPI pair."""
    npi_columns = ["billing_npi", "rendering_npi", "attending_npi"]
    relation_structs = [
        F.struct(
            F.lit(f"{source}_{target}").alias("relation"),
            F.col(f"{source}_npi").alias("from_npi"),
            F.col(f"{target}_npi").alias("to_npi"),
        )
        for source, target in RELATIONS
    ]
    return (
        deduplicate_claims(claims, *npi_columns, "service_date", "paid_amount")
        .select("service_date", "paid_amount", F.inline(F.array(*relation_structs)))
        .filter(is_non_empty("from_npi") & is_non_empty("to_npi"))
        .groupBy("relation", "from_npi", "to_npi")
        .agg(
            F.count("*").alias("claim_count"),
            F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(MONEY).alias("paid_total"),
            F.min("service_date").alias("first_service"),
            F.max("service_date").alias("last_service"),
        )
    )


def compare_membership_to_billing(links: DataFrame, claims: DataFrame) -> DataFrame:
    """Count members with and without claims, and non-member billing, per billing NPI."""
    billed_pairs = (
        deduplicate_claims(claims, "rendering_npi", "billing_npi", "paid_amount")
        .withColumnsRenamed({"rendering_npi": "ind_npi", "billing_npi": "bill_npi"})
        .groupBy("ind_npi", "bill_npi")
        .agg(F.count("*").alias("claims"), F.sum("paid_amount").alias("paid"))
    )
    is_valid_pair = "ind_npi <> '' AND bill_npi <> '' AND ind_npi <> bill_npi"
    allowed_pairs = links.filter(is_valid_pair).withColumn("allowed", F.lit(True))
    is_unsupported = F.col("allowed").isNull()
    unsupported_claims = F.sum(F.when(is_unsupported, F.col("claims")))
    unsupported_paid = F.sum(F.when(is_unsupported, F.col("paid")))
    return (
        allowed_pairs.join(
            billed_pairs.filter(is_valid_pair), ["ind_npi", "bill_npi"], "full"
        )
        .groupBy("bill_npi")
        .agg(
            F.count_if(F.expr("allowed AND claims IS NOT NULL")).alias(
                "confirmed_pairs"
            ),
            F.count_if(F.col("claims").isNull()).alias("unused_pairs"),
            F.count_if(is_unsupported).alias("unsupported_pairs"),
            F.coalesce(unsupported_claims, F.lit(0)).alias("unsupported_claims"),
            F.coalesce(unsupported_paid, F.lit(0))
            .cast(MONEY)
            .alias("unsupported_paid"),
        )
    )
