"""Fallback matching for facilities whose ZIP or name differs from their organization's."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import address_key, place_key
from carespine.functions.names import name_key
from carespine.functions.similarity import name_similarity
from carespine.operators.joins import salted_join
from carespine.plans.bridge import (
    DEFAULT_THRESHOLD,
    HIGH_CONFIDENCE,
    bridge_ccn_npi,
    match_records,
    prepare_facilities,
)
from carespine.plans.model import ProviderModel
from carespine.sources.sinks import write_output

CITY_METHOD = "name+city_fuzzy"


def second_pass_city_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retry unmatched facilities with city-level blocking and write the extended bridge."""
    facilities, organizations, links = ProviderModel(spark, data_dir).stored_match()
    extended = extend_links_by_city(facilities, organizations, links)
    return write_output(extended, out_dir, "bridge_ccn_npi_extended")


def approx_statewide_name_match(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_CONFIDENCE
) -> DataFrame:
    """Find near-identical facility and organization names anywhere in a state."""
    return find_statewide_pairs(
        *ProviderModel(spark, data_dir).stored_match_sides(), threshold
    )


def address_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the sole organization at an unmatched facility's address, to catch trade names."""
    facilities, organizations, links = ProviderModel(spark, data_dir).stored_match()
    return match_single_org_addresses(
        facilities.join(links, "ccn", "left_anti"), organizations
    )


def extend_links_by_city(
    facilities: DataFrame,
    organizations: DataFrame,
    links: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Append each unmatched facility's best match in the same state and city to `links`."""
    block_keys = {"state": place_key("state"), "city": place_key("city")}
    unmatched = facilities.join(links, "ccn", "left_anti").withColumns(block_keys)
    city_links = bridge_ccn_npi(
        unmatched,
        organizations.withColumns(block_keys),
        threshold,
        list(block_keys),
        CITY_METHOD,
    )
    return links.unionByName(city_links)


def find_statewide_pairs(
    facilities: DataFrame, organizations: DataFrame, threshold: float = HIGH_CONFIDENCE
) -> DataFrame:
    """Return all same-state pairs that meet the threshold. The index has no false negatives."""
    pairs = match_records(
        prepare_facilities(facilities.select("ccn", "name", "state"), block=["state"]),
        organizations.select("npi", "org_name", "state"),
        threshold,
    )
    return pairs.select("ccn", "npi", "state", "match_score")


def match_single_org_addresses(
    facilities: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Match facilities to addresses with exactly one organization and score name similarity."""
    address_cols = ["zip5", "address"]
    single_org_addresses = (
        organizations.withColumn("address", address_key("addr1"))
        .groupBy(*address_cols)
        .agg(
            F.count("*").alias("occupants"),
            F.min(F.struct("npi", "org_name")).alias("only"),
        )
        .filter("occupants = 1 AND zip5 <> '' AND address <> ''")
    )
    score = name_similarity(name_key("name"), name_key("only.org_name"))
    keyed_facilities = facilities.withColumn("address", address_key("addr"))
    return salted_join(keyed_facilities, single_org_addresses, address_cols).select(
        "ccn", F.col("name").alias("facility_name"), "only.*", score.alias("name_score")
    )
