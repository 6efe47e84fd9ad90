"""Streaming validation of the provider IDs on incoming claims against the identity table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import (
    NPI_DIGITS,
    blank_to_null,
    is_active,
    is_digits,
    is_organization,
)
from carespine.operators.joins import salted_join
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize
from carespine.runtime.threads import run_in_parallel
from carespine.sources.sinks import resolve_output_folder
from carespine.sources.tables import SCHEMAS
from carespine.streaming.feeds import (
    FILES_PER_BATCH,
    BatchLog,
    drain,
    read_feed,
    deduplicate_stream,
)

ROLES = ("billing", "rendering", "attending")
PROBLEMS_SCHEMA = "provider_role string, npi string, problem string"


def stream_claims_screening(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Route claims to `claims_accepted` or `claims_quarantine`, and return the problems found.

    The quarantine table has one row per problem, each containing the full claim.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    schema = SCHEMAS["payer_claims"]
    accepted = BatchLog(spark, out_dir, "claims_accepted", schema)
    quarantine = BatchLog(
        spark, out_dir, "claims_quarantine", f"{schema}, {PROBLEMS_SCHEMA}"
    )
    providers = materialize(
        ProviderModel(spark, data_dir).providers("entity_type"), "providers"
    )

    def screen_batch(batch_df: DataFrame, batch_id: int) -> None:
        problems = materialize(claim_problems(batch_df, providers), "claim-problems")
        run_in_parallel(
            spark,
            lambda: accepted.append(
                batch_df.join(problems, "claim_id", "left_anti"), batch_id
            ),
            lambda: quarantine.append(batch_df.join(problems, "claim_id"), batch_id),
        )

    claims = read_feed(spark, data_dir, "payer_claims", files_per_batch)
    drain(
        deduplicate_stream(claims, ["claim_id"]),
        screen_batch,
        out_dir,
        "claims_screening",
    )
    return quarantine.read().select("claim_id", "provider_role", "npi", "problem")


def claim_problems(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return one row per claim and role with an invalid NPI. Only the attending NPI is optional."""
    claim_npis = (
        claims.select(
            "claim_id", *[blank_to_null(f"{role}_npi").alias(role) for role in ROLES]
        )
        .unpivot("claim_id", list(ROLES), "provider_role", "npi")
        .filter("npi IS NOT NULL OR provider_role <> 'attending'")
    )
    provider_lookup = providers.select("npi", "entity_type", F.lit(True).alias("known"))
    problem = (
        F.when(F.col("npi").isNull(), "missing")
        .when(~is_digits(F.col("npi"), NPI_DIGITS), "malformed")
        .when(F.col("known").isNull(), "unknown")
        .when(~is_active(), "inactive")
        .when(
            is_organization() & (F.col("provider_role") != "billing"), "not_individual"
        )
    )
    return (
        salted_join(claim_npis, provider_lookup, ["npi"], "left")
        .select("claim_id", "provider_role", "npi", problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )
