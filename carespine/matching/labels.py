"""Facility-organization pairs manually labelled as matches or non-matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespine.operators.dedup import deduplicate_by_key
from carespine.operators.joins import salted_join
from carespine.operators.skew import find_skewed_values


def build_labelled_pairs(
    labels: DataFrame, facilities: DataFrame, providers: DataFrame
) -> DataFrame:
    """Join each pair's latest `label` to both records, dropping pairs with an unknown CCN or NPI."""
    latest = deduplicate_by_key(
        labels, ["ccn", "npi"], [F.desc("reviewed_at"), F.desc("review_id")]
    )
    pairs = latest.select("ccn", "npi", "reviewed_at", F.col("is_match").alias("label"))
    return join_pair_records(pairs, facilities, providers)


def join_pair_records(
    pairs: DataFrame, facilities: DataFrame, providers: DataFrame
) -> DataFrame:
    """Join pairs to facilities and providers, prefixing conflicting provider columns with `org_`."""
    shared_cols = set(facilities.columns) & set(providers.columns)
    organizations = providers.withColumnsRenamed(
        {name: f"org_{name}" for name in shared_cols}
    )
    skewed_keys = find_skewed_values(pairs.select("ccn"), pairs.select("npi"))
    with_facility = salted_join(pairs, facilities, ["ccn"], heavy=skewed_keys)
    return salted_join(with_facility, organizations, ["npi"], heavy=skewed_keys)
