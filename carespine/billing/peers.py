"""Clinician payments benchmarked against peers in the same specialty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.billing.claims import MONEY, deduplicate_claims
from carespine.functions.fields import is_non_empty, is_individual
from carespine.operators.groups import with_group_totals
from carespine.operators.joins import lookup_join
from carespine.operators.sequence import with_sequence_columns
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize

_PEER_GROUP_KEYS = ["primary_taxonomy"]


def specialty_peer_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each clinician's payments with specialty peers to find billing outliers."""
    model = ProviderModel(spark, data_dir)
    return compare_payments_to_peers(
        model.source("payer_claims"), model.providers("primary_taxonomy")
    )


def compare_payments_to_peers(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return one row per individual who has a primary taxonomy and rendered a claim.

    Each row has the individual's `claim_count` and `paid_total`, plus statistics over all rows
    with that taxonomy, including their own: `peer_count`, the exact `peer_median`, and
    `share_below` (the fraction paid strictly less). Ranking is split across partitions, so it
    scales even when one specialty accounts for most of the rows.
    """
    rendered_claims = claims.filter(is_non_empty("rendering_npi"))
    totals = deduplicate_claims(rendered_claims, "rendering_npi", "paid_amount")
    totals = totals.groupBy(F.col("rendering_npi").alias("npi")).agg(
        F.count("*").alias("claim_count"),
        F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(MONEY).alias("paid_total"),
    )
    clinicians = (
        providers.filter(is_individual()).select("npi", *_PEER_GROUP_KEYS).dropna()
    )
    payments = materialize(clinicians.join(totals, "npi"), "clinician-totals")
    ranked = materialize(
        with_sequence_columns(payments, _PEER_GROUP_KEYS, ["paid_total", "npi"]),
        "ranked-totals",
    )

    peer_counts = materialize(
        payments.groupBy(_PEER_GROUP_KEYS).agg(F.count("*").alias("peer_count")),
        "peers",
    )
    median_rows = lookup_join(ranked, peer_counts, _PEER_GROUP_KEYS).filter(
        "abs(2 * position - peer_count - 1) <= 1"
    )
    median = F.avg("paid_total").cast("double").alias("peer_median")
    medians = materialize(
        median_rows.groupBy(*_PEER_GROUP_KEYS, "peer_count").agg(median), "medians"
    )

    with_below_count = with_group_totals(
        ranked, [*_PEER_GROUP_KEYS, "paid_total"], below=F.min("position") - 1
    )
    share_below = (F.col("below") / F.col("peer_count")).alias("share_below")
    return lookup_join(with_below_count, medians, _PEER_GROUP_KEYS).select(
        *payments.columns, "peer_count", "peer_median", share_below
    )
