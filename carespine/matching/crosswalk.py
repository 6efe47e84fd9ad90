"""Facility crosswalk with manual review labels applied. Labels override name match scores.

The crosswalk is recomputed from the labels on every run, so a rebuild cannot restore a rejected link.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.similarity import indel_distance, similarity_score
from carespine.operators.dedup import deduplicate_by_key
from carespine.operators.joins import salted_join
from carespine.plans.bridge import (
    DEFAULT_THRESHOLD,
    with_facility_name_key,
    with_organization_name_key,
    match_records,
    prepare_facilities,
)
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize
from carespine.sources.sinks import write_output


def reviewed_facility_crosswalk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply manual review labels to the facility links and write `facility_crosswalk`."""
    model = ProviderModel(spark, data_dir)
    crosswalk = apply_review_labels(*model.stored_match(), model.source("link_reviews"))
    return write_output(crosswalk, out_dir, "facility_crosswalk")


def apply_review_labels(
    facilities: DataFrame,
    organizations: DataFrame,
    links: DataFrame,
    labels: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return one row per facility with its `npi`, match `basis` and the `auto_npi` from `links`.

    Only the latest label for each pair is used. In order of precedence, `basis` is 'reviewed' for
    the most recently confirmed organization, 'matched' for the best non-rejected candidate,
    'rejected' if all candidates were rejected, or 'unlinked' if there were none. A confirmed pair
    has a score only if it is also a match candidate.
    """
    newest_first = [F.desc("reviewed_at"), F.desc("review_id")]
    latest_labels = materialize(
        deduplicate_by_key(labels, ["ccn", "npi"], newest_first), "verdicts"
    )
    org_lookup = organizations.selectExpr("npi", "org_name", "zip5 AS org_zip5")
    confirmed = salted_join(latest_labels.filter("is_match"), org_lookup, ["npi"])
    facility_df = facilities.select("ccn", "name", "zip5")
    confirmed = deduplicate_by_key(confirmed, ["ccn"], newest_first).join(
        facility_df, "ccn"
    )

    # Only facilities whose automatic link was rejected need to be rematched.
    rejected = latest_labels.filter("NOT is_match").select("ccn", "npi")
    to_rematch = facility_df.join(
        links.join(rejected, ["ccn", "npi"], "left_semi"), "ccn", "left_semi"
    )
    org_df = organizations.select("npi", "org_name", "zip5")
    rematched = match_records(prepare_facilities(to_rematch), org_df, threshold)
    link_columns = ["ccn", "npi", "match_score"]
    candidates = links.select(link_columns).union(rematched.select(link_columns))
    remaining = candidates.join(rejected, ["ccn", "npi"], "left_anti")

    eligible = _with_match_score(confirmed, threshold).unionByName(
        remaining, allowMissingColumns=True
    )
    best_links = deduplicate_by_key(
        eligible, ["ccn"], [F.desc("review_id"), F.desc("match_score"), "npi"]
    )
    basis = (
        F.when(F.isnotnull("review_id"), "reviewed")
        .when(F.isnotnull("npi"), "matched")
        .when(F.isnotnull("auto_npi"), "rejected")
        .otherwise("unlinked")
    )
    return (
        facility_df.join(best_links, "ccn", "left")
        .join(links.selectExpr("ccn", "npi AS auto_npi"), "ccn", "left")
        .select(
            "ccn", "npi", basis.alias("basis"), "match_score", "review_id", "auto_npi"
        )
    )


def _with_match_score(pairs: DataFrame, threshold: float) -> DataFrame:
    """Score pairs that share a ZIP code and meet the threshold; other pairs get a null score."""
    keyed = with_organization_name_key(with_facility_name_key(pairs))
    distance = F.col("distance")
    total_length = F.length("left_key") + F.length("right_key")
    is_candidate = F.expr("zip5 = org_zip5 AND left_key <> '' AND right_key <> ''")
    is_candidate &= 100 * (total_length - distance) >= threshold * total_length
    score = F.when(is_candidate, similarity_score(distance, total_length)).alias(
        "match_score"
    )
    with_distance = keyed.withColumn(
        "distance", indel_distance("left_key", "right_key")
    )
    return with_distance.select("ccn", "npi", score, "review_id")
