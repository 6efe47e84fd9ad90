"""Backfill tax ids that the registry suppresses, using only values found in source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.billing.claims import deduplicate_claims
from carespine.functions.fields import is_digits, zip5
from carespine.functions.names import name_key
from carespine.operators.dedup import deduplicate_by_key
from carespine.operators.joins import salted_join
from carespine.operators.name_join import join_similar_names
from carespine.plans.bridge import DEFAULT_THRESHOLD, with_organization_name_key
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize_all

TIN_DIGITS = 9
TIN_FILLED = "filled_internal"


def tin_backfill_from_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each NPI's tax id from the claims that it billed."""
    model = ProviderModel(spark, data_dir)
    return infer_tins_from_claims(model.providers(), model.source("payer_claims"))


def nonprofit_ein_match(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Recover the tax ids of nonprofits by matching their names to public tax filings."""
    model = ProviderModel(spark, data_dir)
    return match_eins_from_filings(
        model.organizations(), model.source("nonprofit_filings"), threshold
    )


def infer_tins_from_claims(providers: DataFrame, claims: DataFrame) -> DataFrame:
    """Select each NPI's most frequent tax id, breaking ties by latest claim, then lowest id."""
    tin = F.translate("billing_tin", " -", "")
    valid_claims = (
        deduplicate_claims(claims, "billing_npi", "billing_tin", "received_at")
        .select(F.col("billing_npi").alias("npi"), tin.alias("tin"), "received_at")
        .filter(is_digits(F.col("tin"), TIN_DIGITS))
    )
    sort_key = F.struct(-F.col("claims"), -F.unix_micros("latest"), "tin")
    inferred_tins = (
        valid_claims.groupBy("npi", "tin")
        .agg(F.count("*").alias("claims"), F.max("received_at").alias("latest"))
        .groupBy("npi")
        .agg(
            F.min_by("tin", sort_key).alias("tin"),
            F.max("claims").alias("tin_claims"),
            F.count("*").alias("distinct_tins"),
        )
    )
    status = F.when(F.col("tin").isNotNull(), TIN_FILLED).otherwise(F.col("tin_status"))
    return (
        providers.join(inferred_tins, "npi", "left")
        .select("npi", "tin", "tin_claims", "distinct_tins", status.alias("tin_status"))
        .fillna(0)
    )


def match_eins_from_filings(
    organizations: DataFrame, filings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each organization's best-matching filing in its ZIP and its count of matching EINs.

    Ties are broken by latest tax year, then lowest EIN, then filer name in ascending order.
    """
    filer_keys = ["zip5", "left_key"]
    org_keys = ["zip5", "right_key"]
    filings = filings.withColumns(
        {"zip5": zip5("zip"), "left_key": name_key("filer_name")}
    )
    filings = filings.filter("zip5 <> ''").select(
        *filer_keys, "ein", "filer_name", "tax_year"
    )
    latest = deduplicate_by_key(
        filings, [*filer_keys, "ein"], [F.desc("tax_year"), "filer_name"]
    )
    filers, orgs = materialize_all(
        filers=latest,
        holders=with_organization_name_key(organizations).select("npi", *org_keys),
    )
    name_matches = join_similar_names(
        filers.select(*filer_keys).distinct(),
        orgs.select(*org_keys).distinct(),
        ["zip5"],
        threshold,
    )
    filing = F.struct("ein", "filer_name", "tax_year", "match_score")
    sort_key = F.expr("struct(-match_score, -bigint(tax_year), ein, filer_name)")
    best_matches = (
        salted_join(filers, name_matches, filer_keys)
        .groupBy(*org_keys)
        .agg(
            F.min_by(filing, sort_key).alias("best"),
            F.count_distinct("ein").alias("ein_count"),
        )
    )
    return salted_join(orgs, best_matches, org_keys).select(
        "npi", "best.*", "ein_count"
    )
