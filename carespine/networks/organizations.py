"""Relationships between organization NPIs: subpart hierarchies, health systems and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import address_key, blank_to_null
from carespine.functions.names import name_key
from carespine.operators.chains import find_roots_breaking_cycles
from carespine.operators.components import connected_components
from carespine.operators.dedup import top_n_per_key
from carespine.operators.groups import with_group_totals
from carespine.operators.joins import salted_join
from carespine.operators.name_join import join_similar_names
from carespine.operators.skew import find_skewed_keys
from carespine.plans.bridge import DEFAULT_THRESHOLD
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize

# Geographic scopes for the parent lookup, narrowest first.
PARENT_SCOPES = ("zip5", "state", "national")


def subpart_parent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each subpart's parent, which the registry gives only by name, to an NPI."""
    return resolve_parents(ProviderModel(spark, data_dir).organizations())


def subpart_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every subpart to its root organization."""
    return build_organization_hierarchy(subpart_parent_links(spark, data_dir))


def health_system_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group organizations into systems by parent links and shared enrolling entities."""
    model = ProviderModel(spark, data_dir)
    _, organizations, links = model.stored_match()
    systems = group_related_organizations(organizations, model.source("enrollments"))
    return summarize_systems(systems, links)


def organization_duplicate_clusters(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Cluster organizations registered more than once at one address under similar names."""
    return find_duplicate_clusters(
        ProviderModel(spark, data_dir).organizations(), threshold
    )


def resolve_parents(organizations: DataFrame) -> DataFrame:
    """Link each subpart to the lowest other NPI matching its parent name in the narrowest scope.

    The parent is one of the two lowest NPIs per name and location, since the lowest may be the
    subpart itself. Joining only those two limits fan-out when many organizations share a name.
    """
    keyed_orgs = organizations.select(
        "npi",
        "is_subpart",
        "parent_lbn",
        name_key("org_name").alias("own_key"),
        name_key("parent_lbn").alias("parent_key"),
        F.array(blank_to_null("zip5"), "state", F.lit("")).alias("places"),
    )
    keyed_orgs = materialize(keyed_orgs, "parent-keys")
    subparts = keyed_orgs.filter("is_subpart = 'Y'")
    candidates = keyed_orgs.filter("own_key <> ''").select(
        F.col("npi").alias("parent_npi"), F.col("own_key").alias("parent_key"), "places"
    )

    join_keys = ["parent_key", "scope", "place"]
    two_lowest = top_n_per_key(
        _explode_scopes(candidates, "parent_npi"), join_keys, ["parent_npi"], 2, "rank"
    )
    is_not_self = F.col("npi") != F.col("parent_npi")
    parents = (
        salted_join(
            _explode_scopes(subparts, "npi"),
            two_lowest,
            join_keys,
            condition=is_not_self,
        )
        .groupBy("npi")
        .agg(F.min(F.struct("scope", "parent_npi")).alias("nearest"))
    )
    candidate_counts = candidates.groupBy("parent_key").count()
    scope = F.coalesce(
        F.get(F.lit(list(PARENT_SCOPES)), "nearest.scope"), F.lit("none")
    )
    return (
        salted_join(subparts, candidate_counts, ["parent_key"], "left")
        .join(parents, "npi", "left")
        .select(
            "npi",
            "parent_lbn",
            "nearest.parent_npi",
            scope.alias("match_scope"),
            F.expr("coalesce(count - int(own_key = parent_key), 0) AS candidate_count"),
        )
    )


def build_organization_hierarchy(parent_links: DataFrame) -> DataFrame:
    """Return the `root_npi`, `depth` and `family_size` of each NPI in a parent link."""
    parent_edges = materialize(_get_parent_edges(parent_links), "parent-links")
    children = find_roots_breaking_cycles(parent_edges).selectExpr(
        "node AS npi", "end AS root_npi", "int(hops) AS depth"
    )
    roots = children.selectExpr("root_npi AS npi", "root_npi", "0 AS depth").distinct()
    return with_group_totals(
        children.union(roots), ["root_npi"], family_size=F.count("*")
    )


def group_related_organizations(
    organizations: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Assign each organization's `npi` a `system` label identifying its connected component.

    The NPIs of an enrolling entity are connected to its lowest NPI rather than pairwise.
    """
    enrolled = enrollments.filter("pecos_asct_cntl_id <> ''").select(
        "pecos_asct_cntl_id", "npi"
    )
    skewed_keys = find_skewed_keys(enrolled, ["npi"])
    enrolled = salted_join(
        enrolled.distinct(), organizations.select("npi"), ["npi"], heavy=skewed_keys
    )
    enrolled = materialize(enrolled, "enrolled-organizations")
    siblings = with_group_totals(enrolled, ["pecos_asct_cntl_id"], lowest=F.min("npi"))
    edges = _get_parent_edges(resolve_parents(organizations)).union(
        siblings.filter("npi <> lowest").select("npi", "lowest")
    )
    components = connected_components(edges).toDF("npi", "component")
    labelled = organizations.join(components, "npi", "left")
    return labelled.select("npi", F.coalesce("component", "npi").alias("system"))


def summarize_systems(systems: DataFrame, links: DataFrame) -> DataFrame:
    """Identify each system by its lowest NPI and count its organizations and linked facilities."""
    facility_counts = links.groupBy("npi").agg(F.count("*").alias("owned"))
    return with_group_totals(
        materialize(systems.join(facility_counts, "npi", "left").fillna(0), "systems"),
        ["system"],
        system_npi=F.min("npi"),
        org_count=F.count("*"),
        facility_count=F.sum("owned"),
    ).drop("system", "owned")


def find_duplicate_clusters(
    organizations: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Cluster organizations at the same address by transitive name similarity, omitting singletons.

    Before comparison, identical name keys at an address are collapsed to their lowest NPI.
    """
    address_cols = ["zip5", "address"]
    keyed_orgs = organizations.select(
        "npi",
        "zip5",
        address_key("addr1").alias("address"),
        name_key("org_name").alias("key"),
    )
    keyed_orgs = materialize(keyed_orgs, "located").filter(
        "zip5 <> '' AND address <> '' AND key <> ''"
    )
    names = keyed_orgs.groupBy(*address_cols, "key").agg(
        F.min("npi").alias("node"), F.count("*").alias("npis")
    )
    names = materialize(names, "site-names")

    shared_addresses = names.groupBy(*address_cols).count().filter("count > 1")
    candidates = salted_join(names, shared_addresses, address_cols, "left_semi").drop(
        "npis"
    )
    similar_pairs = join_similar_names(
        candidates.toDF(*address_cols, "left_key", "one"),
        candidates.toDF(*address_cols, "right_key", "other"),
        address_cols,
        threshold,
        condition=F.col("one") < F.col("other"),
    )
    labelled = names.join(
        connected_components(similar_pairs.select("one", "other")), "node", "left"
    )
    clustered = with_group_totals(
        labelled.filter("component IS NOT NULL OR npis > 1").withColumn(
            "component", F.coalesce("component", "node")
        ),
        ["component"],
        cluster_npi=F.min("node"),
        cluster_size=F.sum("npis"),
        name_count=F.count("*"),
    )
    members = salted_join(keyed_orgs, clustered, [*address_cols, "key"])
    return members.select("npi", "cluster_npi", "cluster_size", "name_count")


def _explode_scopes(df: DataFrame, id_col: str) -> DataFrame:
    scopes = F.posexplode("places").alias("scope", "place")
    return df.select(id_col, "parent_key", scopes).filter("place IS NOT NULL")


def _get_parent_edges(parent_links: DataFrame) -> DataFrame:
    return parent_links.filter("parent_npi IS NOT NULL").select("npi", "parent_npi")
