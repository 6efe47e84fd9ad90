"""Graph of clinicians and billing organizations connected by reassignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.operators.communities import modularity_communities
from carespine.operators.components import connected_components
from carespine.operators.edges import compute_degrees
from carespine.operators.groups import with_group_totals
from carespine.operators.pagerank import pagerank
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize


def billing_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the network of clinicians and billing organizations."""
    return find_network_components(_load_network_edges(spark, data_dir))


def billing_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each clinician and billing organization."""
    return pagerank(_load_network_edges(spark, data_dir)).toDF(
        "npi", "degree", "centrality"
    )


def billing_network_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in the network, most of which is one giant component."""
    return find_network_communities(_load_network_edges(spark, data_dir))


def build_network_edges(links: DataFrame) -> DataFrame:
    """Build distinct undirected edges between NPIs from billing links, excluding self-loops."""
    endpoints = [F.least("ind_npi", "bill_npi"), F.greatest("ind_npi", "bill_npi")]
    return (
        links.filter("ind_npi <> bill_npi")
        .select(*endpoints)
        .toDF("low_npi", "high_npi")
        .distinct()
    )


def find_network_components(edges: DataFrame) -> DataFrame:
    """Return each NPI with its degree and its component's lowest NPI, node count and edge count."""
    nodes = compute_degrees(edges).join(connected_components(edges), "node")
    return with_group_totals(
        materialize(nodes.withColumnRenamed("node", "npi"), "network-nodes"),
        ["component"],
        network_npi=F.min("npi"),
        node_count=F.count("*"),
        edge_count=F.expr("sum(degree) div 2"),
    ).drop("component")


def find_network_communities(edges: DataFrame) -> DataFrame:
    """Return each NPI with its degree and its community's lowest NPI and size."""
    return with_group_totals(
        modularity_communities(edges).withColumnRenamed("node", "npi"),
        ["community"],
        community_npi=F.min("npi"),
        community_size=F.count("*"),
    ).drop("community")


def _load_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    links = ProviderModel(spark, data_dir).billing_links()
    return materialize(build_network_edges(links), "network-edges")
