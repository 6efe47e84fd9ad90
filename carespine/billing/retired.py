"""Claims that reference an NPI that has been replaced in the registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import is_active
from carespine.networks.successors import resolve_final_successors
from carespine.operators.joins import lookup_join, salted_join
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize

ROLES = ("billing", "rendering", "attending")


def claims_under_retired_npis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claims that reference a replaced NPI, with the successor they should have used."""
    model = ProviderModel(spark, data_dir)
    successors = resolve_final_successors(model.source("npi_registry"))
    providers = model.providers("entity_type")
    return find_retired_npi_references(
        model.source("payer_claims"), successors, providers
    )


def find_retired_npi_references(
    claims: DataFrame, successors: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return one row per claim and `provider_role` whose NPI has a row in `successors`.

    `successors` is the output of `resolve_final_successors`. Replacements have no effective date,
    so claims are not filtered by date. Deduplication runs last, when few rows remain.
    """
    active_npis = providers.filter(is_active()).selectExpr(
        "npi AS final_npi", "true AS final_is_active"
    )
    # Force a sort-merge join: file-based size estimates make the NPIs look small enough to
    # broadcast when they are not.
    active_npis = active_npis.hint("merge")
    retired = materialize(successors.filter("npi <> ''"), "successors")
    retired = salted_join(retired, active_npis, ["final_npi"], "left").fillna(
        False, "final_is_active"
    )
    retired = materialize(
        retired.withColumnRenamed("npi", "retired_npi"), "retired-npis"
    )

    claim_columns = ["claim_id", "service_date", "paid_amount"]
    role_columns = [F.col(f"{role}_npi").alias(role) for role in ROLES]
    claim_npis = claims.unpivot(
        claim_columns, role_columns, "provider_role", "retired_npi"
    )
    matched = lookup_join(claim_npis, retired, ["retired_npi"])
    return matched.select(
        "claim_id", "provider_role", *retired.columns, *claim_columns[1:]
    ).distinct()
