"""Detection of shared practice addresses and possible duplicate individuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import (
    address_key,
    is_active,
    is_non_empty,
    is_individual,
    is_organization,
)
from carespine.operators.groups import with_group_totals
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize


def practice_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by providers, which suggest affiliation when no reassignment exists."""
    return find_shared_addresses(
        ProviderModel(spark, data_dir).providers("primary_taxonomy")
    )


def duplicate_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag individuals who may have more than one NPI."""
    return find_possible_duplicate_individuals(
        ProviderModel(spark, data_dir).providers("primary_taxonomy")
    )


def find_shared_addresses(providers: DataFrame) -> DataFrame:
    """Count providers and specialties at each address with two or more active NPIs.

    `sole_org_npi` is set only when the address has exactly one organization.
    """
    active = providers.filter(is_active()).withColumn(
        "address_key", address_key("addr1")
    )
    org_count = F.count_if(is_organization())
    org_npi = F.min(F.when(is_organization(), F.col("npi")))
    return (
        active.filter(is_non_empty("zip5") & is_non_empty("address_key"))
        .groupBy("zip5", "address_key")
        .agg(
            F.count_if(is_individual()).alias("individual_count"),
            org_count.alias("org_count"),
            F.count_distinct("primary_taxonomy").alias("specialty_count"),
            F.when(org_count == 1, org_npi).alias("sole_org_npi"),
        )
        .filter("individual_count + org_count >= 2")
    )


def find_possible_duplicate_individuals(providers: DataFrame) -> DataFrame:
    """Return NPIs that match another on name, ZIP and primary taxonomy, with their match group."""
    match_keys = ["name_key", "zip5", "primary_taxonomy"]
    name_key = F.trim(F.regexp_replace(F.upper("individual_name"), "[ \t]+", " "))
    individuals = (
        providers.filter(is_individual())
        .withColumn("name_key", name_key)
        .select("npi", *match_keys)
    )
    individuals = materialize(individuals, "individuals").filter(
        is_non_empty("name_key")
        & is_non_empty("zip5")
        & is_non_empty("primary_taxonomy")
    )
    members = with_group_totals(
        individuals, match_keys, group_npi=F.min("npi"), group_size=F.count("*")
    )
    return members.filter("group_size >= 2").select(
        "npi", "name_key", "group_npi", "group_size"
    )
