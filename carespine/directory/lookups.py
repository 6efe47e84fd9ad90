"""Common queries on a built master or identity table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import ORGANIZATION, is_active
from carespine.operators.joins import salted_join
from carespine.operators.rollup import attach_rollups
from carespine.plans.bridge import HIGH_CONFIDENCE
from carespine.plans.jobs import get_or_build_master
from carespine.plans.master import roll_up_facilities, roll_up_taxonomies
from carespine.plans.model import ProviderModel
from carespine.plans.tables import filter_organizations

GENERAL_HOSPITAL = "282N00000X"

DIRECTORY_COLUMNS = (
    "npi entity_type org_name individual_name city state zip5 primary_taxonomy"
).split()


def orgs_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organizations by state, in descending order of count."""
    return count_organizations(ProviderModel(spark, data_dir).organizations("state"))


def providers_by_primary_taxonomy(
    spark: SparkSession, data_dir: str, code: str = GENERAL_HOSPITAL
) -> DataFrame:
    """List the providers whose primary taxonomy is `code`."""
    return with_primary_taxonomy(
        ProviderModel(spark, data_dir).providers("primary_taxonomy"), code
    )


def state_organizations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = "NY",
    entity_type: str = ORGANIZATION,
) -> DataFrame:
    """Read one state's organizations from the national master, building it first if needed."""
    return in_state(get_or_build_master(spark, data_dir, out_dir), state, entity_type)


def bridged_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List organizations with linked facilities, including the CCNs and match scores."""
    model = ProviderModel(spark, data_dir)
    if master := model.built("master"):
        return with_facilities(master)
    _, organizations, links = model.stored_match()
    return with_facilities(organizations.join(roll_up_facilities(links), "npi"))


def high_confidence_links(
    spark: SparkSession, data_dir: str, min_score: float = HIGH_CONFIDENCE
) -> DataFrame:
    """List the facility links that score high enough to skip manual review."""
    _, organizations, links = ProviderModel(spark, data_dir).stored_match()
    return trusted_links(links, organizations, min_score)


def active_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider directory with all specialties, excluding deactivated NPIs."""
    model = ProviderModel(spark, data_dir)
    if master := model.built("master"):
        return active_entries(master)
    return build_active_directory(
        model.providers("primary_taxonomy"), model.taxonomies()
    )


def count_organizations(providers: DataFrame) -> DataFrame:
    """Return `org_count` per state, in descending order."""
    counts = (
        filter_organizations(providers)
        .groupBy("state")
        .agg(F.count("*").alias("org_count"))
    )
    return counts.orderBy(F.desc("org_count"), F.asc_nulls_last("state"))


def with_primary_taxonomy(
    providers: DataFrame, code: str = GENERAL_HOSPITAL
) -> DataFrame:
    """Return the NPI, name and location of providers whose primary taxonomy is `code`."""
    filtered = providers.filter(F.col("primary_taxonomy") == code)
    return filtered.select("npi", "org_name", "city", "state")


def in_state(
    master: DataFrame, state: str = "NY", entity_type: str = ORGANIZATION
) -> DataFrame:
    """Filter by state and entity type. On a stored master, both predicates are pushed down."""
    return master.filter(
        (F.col("state") == state) & (F.col("entity_type") == entity_type)
    )


def with_facilities(master: DataFrame) -> DataFrame:
    """Return the master rows that have at least one facility link."""
    linked = master.filter(F.col("linked_ccns") != "")
    return linked.select("npi", "org_name", "linked_ccns", "ccn_match_scores")


def trusted_links(
    links: DataFrame, providers: DataFrame, min_score: float = HIGH_CONFIDENCE
) -> DataFrame:
    """Return links that score at least `min_score`, with their organization's name and state."""
    high_confidence = links.filter(F.col("match_score") >= min_score)
    enriched = salted_join(
        high_confidence, providers.select("npi", "org_name", "state"), ["npi"]
    )
    return enriched.select(
        "ccn", "facility_name", "npi", "org_name", "state", "match_score"
    )


def build_active_directory(providers: DataFrame, taxonomies: DataFrame) -> DataFrame:
    """Return active individuals and organizations with their locations and taxonomy lists."""
    active = providers.filter(is_active()).select(*DIRECTORY_COLUMNS)
    return attach_rollups(active, [roll_up_taxonomies(taxonomies)], "npi")


def active_entries(master: DataFrame) -> DataFrame:
    """Return the same rows as `build_active_directory`, reusing the master's taxonomy lists."""
    return master.filter(is_active()).select(
        *DIRECTORY_COLUMNS, "all_taxonomies", "taxonomy_count"
    )
