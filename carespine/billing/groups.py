"""Billing groups derived from reassignments.

`links` is always `carespine.plans.tables.billing_links`: distinct pairs of `ind_npi` (the member)
and `bill_npi` (the group).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import is_individual, is_organization
from carespine.operators.joins import many_to_many_join, salted_join
from carespine.operators.overlap import overlapping_sets
from carespine.operators.skew import find_skewed_keys, find_skewed_values
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize, materialize_all
from carespine.runtime.threads import run_in_parallel

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def effective_billing_npis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the NPIs each individual may bill under, defaulting to their own NPI."""
    model = ProviderModel(spark, data_dir)
    return billing_options(model.providers("is_sole_prop"), model.reassignments())


def billing_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each billing organization by member count, state coverage and specialties."""
    model = ProviderModel(spark, data_dir)
    return profile_groups(
        model.stored_billing_links(), model.providers("primary_taxonomy")
    )


def billing_group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billing organizations that share clinicians, a sign of common ownership."""
    return groups_sharing_members(ProviderModel(spark, data_dir).stored_billing_links())


def facility_clinician_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clinicians who may bill under each facility's organization."""
    model = ProviderModel(spark, data_dir)
    link_tables = run_in_parallel(
        spark, model.stored_facility_links, model.stored_billing_links
    )
    return facility_rosters(*link_tables, model.providers("primary_taxonomy"))


def approx_group_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of billing group size in each state."""
    model = ProviderModel(spark, data_dir)
    return group_size_percentiles(model.billing_links(), model.organizations("state"))


def billing_options(providers: DataFrame, reassignments: DataFrame) -> DataFrame:
    """Return each individual's billing NPIs with `basis` 'reassigned', 'unresolved' or 'self'."""
    targets = reassignments.selectExpr("ind_npi AS npi", "bill_npi").filter(
        "npi IS NOT NULL"
    )
    targets, providers = materialize_all(
        targets=targets.distinct(), providers=providers
    )
    resolved_counts = targets.groupBy("npi").agg(F.count("bill_npi").alias("resolved"))
    individuals = providers.filter(is_individual()).select(
        "npi", "is_sole_prop", "individual_name"
    )
    name = F.when(is_organization(), F.col("org_name")).when(
        is_individual(), F.col("individual_name")
    )
    billers = providers.select(F.col("npi").alias("bill_npi"), name.alias("bill_name"))

    hot_keys = find_skewed_values(targets.select("npi"), targets.select("bill_npi"))
    members = salted_join(
        targets.filter("bill_npi IS NOT NULL"), individuals, ["npi"], heavy=hot_keys
    )
    reassigned = salted_join(
        members, billers, ["bill_npi"], "left", heavy=hot_keys
    ).selectExpr(
        "npi", "bill_npi", "'reassigned' AS basis", "is_sole_prop", "bill_name"
    )
    self_or_unresolved = (
        individuals.join(resolved_counts, "npi", "left")
        .filter("resolved IS NULL OR resolved = 0")
        .selectExpr(
            "npi",
            "IF(resolved IS NULL, npi, NULL) AS bill_npi",
            "IF(resolved IS NULL, 'self', 'unresolved') AS basis",
            "is_sole_prop",
            "IF(resolved IS NULL, individual_name, NULL) AS bill_name",
        )
    )
    return reassigned.unionByName(self_or_unresolved)


def profile_groups(links: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each group's member counts, and its active members' state count and top specialty."""
    active_individuals = providers.filter(is_individual()).selectExpr(
        "npi AS ind_npi", "true AS active", "state", "primary_taxonomy AS code"
    )
    members = (
        links.groupBy("ind_npi")
        .agg((F.count("*") == 1).alias("exclusive"))
        .join(active_individuals, "ind_npi", "left")
    )
    member_counts = (
        salted_join(links, members, ["ind_npi"])
        .groupBy("bill_npi", "state", "code")
        .agg(
            F.count("*").alias("member_count"),
            F.count_if("exclusive").alias("exclusive_count"),
            F.count("active").alias("active_count"),
        )
    )
    member_counts = materialize(member_counts, "group-cells")
    sizes = member_counts.groupBy("bill_npi").agg(
        *[
            F.sum(name).alias(name)
            for name in ("member_count", "exclusive_count", "active_count")
        ],
        F.count_distinct("state").alias("state_count"),
    )
    specialties = (
        member_counts.filter("code IS NOT NULL")
        .groupBy("bill_npi", "code")
        .agg(F.sum("member_count").alias("holders"))
        .groupBy("bill_npi")
        .agg(
            F.count("*").alias("specialty_count"),
            F.min_by("code", F.struct(-F.col("holders"), "code")).alias("top_taxonomy"),
            F.max("holders").alias("top_holders"),
        )
    )
    return (
        sizes.join(specialties, "bill_npi", "left")
        .fillna(0, "specialty_count")
        .withColumn("top_share", F.try_divide("top_holders", "active_count"))
        .drop("top_holders")
    )


def groups_sharing_members(links: DataFrame) -> DataFrame:
    """Return group pairs that share at least two members, with their sizes and Jaccard index."""
    pairs = overlapping_sets(links.select("bill_npi", "ind_npi"))
    pairs = materialize(pairs.toDF("npi_a", "npi_b", "shared_count"), "group-pairs")
    sizes = group_sizes(links)
    hot_keys = find_skewed_values(pairs.select("npi_a"), pairs.select("npi_b"))
    pairs = salted_join(pairs, sizes.toDF("npi_a", "size_a"), ["npi_a"], heavy=hot_keys)
    pairs = salted_join(pairs, sizes.toDF("npi_b", "size_b"), ["npi_b"], heavy=hot_keys)
    return pairs.withColumn(
        "jaccard", F.expr("shared_count / (size_a + size_b - shared_count)")
    )


def facility_rosters(
    facility_links: DataFrame, links: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return one row per linked facility and member of its organization's billing group."""
    facilities = facility_links.selectExpr("npi AS bill_npi", "ccn", "match_score")
    clinicians = providers.select(
        F.col("npi").alias("ind_npi"),
        "individual_name",
        "primary_taxonomy",
        "entity_type",
    )
    roster = many_to_many_join(links, facilities, ["bill_npi"])
    hot_keys = find_skewed_keys(links, ["ind_npi"])
    return salted_join(roster, clinicians, ["ind_npi"], "left", heavy=hot_keys).select(
        "ccn",
        "ind_npi",
        "bill_npi",
        "match_score",
        "individual_name",
        "primary_taxonomy",
        is_individual().alias("is_active"),
    )


def group_size_percentiles(links: DataFrame, organizations: DataFrame) -> DataFrame:
    """Return the group count and approximate size percentiles by billing organization state."""
    groups = group_sizes(links).join(organizations, F.col("bill_npi") == F.col("npi"))
    percentiles = F.percentile_approx("size", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return groups.groupBy("state").agg(
        F.count("*").alias("group_count"),
        *[
            percentiles[index].alias(name)
            for index, name in enumerate(["p50", "p90", "p99"])
        ],
        F.max("size").alias("max_size"),
    )


def group_sizes(links: DataFrame) -> DataFrame:
    """Return the member count of each `bill_npi` as `size`."""
    return links.groupBy("bill_npi").agg(F.count("*").alias("size"))
