"""The master's four rollups as standalone jobs that do not require a full build."""

from pyspark.sql import DataFrame, SparkSession

from carespine.plans.master import (
    roll_up_facilities,
    roll_up_incoming_reassignments,
    roll_up_outgoing_reassignments,
    roll_up_taxonomies,
)
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize


def taxonomies_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all taxonomy codes of each provider that has any, with primary codes flagged."""
    return roll_up_taxonomies(ProviderModel(spark, data_dir).taxonomies())


def billers_per_individual(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the organizations each individual reassigns to, including NPIs not in the registry."""
    return roll_up_outgoing_reassignments(_materialize_reassignments(spark, data_dir))


def individuals_per_biller(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the individuals who reassign to each billing NPI, including NPIs not in the registry."""
    return roll_up_incoming_reassignments(_materialize_reassignments(spark, data_dir))


def facilities_per_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CCNs, names and match scores of each linked organization's facilities."""
    return roll_up_facilities(ProviderModel(spark, data_dir).stored_facility_links())


def _materialize_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(ProviderModel(spark, data_dir).reassignments(), "reassignments")
