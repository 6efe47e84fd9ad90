"""Reports for manual link review: ranked candidates, near misses and a stratified sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.operators.dedup import top_n_per_key
from carespine.operators.joins import many_to_many_join, salted_join
from carespine.operators.nearest import find_nearest_names
from carespine.operators.sequence import with_sequence_columns
from carespine.operators.skew import find_skewed_values
from carespine.plans.bridge import (
    DEFAULT_THRESHOLD,
    HIGH_CONFIDENCE,
    with_facility_name_key,
    with_organization_name_key,
    match_names,
    get_organization_names,
)
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize, materialize_all

_FACILITY_NAME_KEYS = ["zip5", "left_key"]


def fuzzy_candidate_pairs(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """List every organization that meets the threshold for a facility, not just the best match."""
    return rank_candidates(
        *ProviderModel(spark, data_dir).stored_match_sides(), threshold
    )


def unbridged_facility_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each unmatched facility has no link, along with its closest candidate."""
    return explain_unmatched_facilities(*ProviderModel(spark, data_dir).stored_match())


def link_review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 10
) -> DataFrame:
    """Draw a deterministic sample of links, stratified by facility category and score band."""
    model = ProviderModel(spark, data_dir)
    return sample_links_by_stratum(
        model.facilities(), model.stored_facility_links(), per_stratum
    )


def rank_candidates(
    facilities: DataFrame,
    organizations: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each facility's candidates with their rank (`place`) and `score_gap` to the best.

    Facilities with the same ZIP and name key share a ranking, so it is computed once per key.
    """
    name_pairs = materialize(
        match_names(facilities, organizations, threshold), "name-pairs"
    )
    candidate_stats = name_pairs.groupBy(*_FACILITY_NAME_KEYS).agg(
        F.max("match_score").alias("best_score"),
        F.sum("org_count").alias("candidate_count"),
    )
    org_keys = with_organization_name_key(organizations).select(
        "npi", "zip5", "right_key"
    )
    candidates = salted_join(org_keys, name_pairs.drop("npi"), ["zip5", "right_key"])
    candidates = materialize(candidates, "candidates")
    ranked = with_sequence_columns(
        candidates, _FACILITY_NAME_KEYS, [F.desc("match_score"), "npi"]
    )
    facility_keys = with_facility_name_key(facilities).select(
        "ccn", *_FACILITY_NAME_KEYS
    )
    facility_keys = salted_join(facility_keys, candidate_stats, _FACILITY_NAME_KEYS)
    return many_to_many_join(ranked, facility_keys, _FACILITY_NAME_KEYS).select(
        "ccn",
        "npi",
        "match_score",
        F.col("position").cast("int").alias("place"),
        (F.col("best_score") - F.col("match_score")).alias("score_gap"),
        "candidate_count",
    )


def explain_unmatched_facilities(
    facilities: DataFrame, organizations: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each unmatched facility with a `reason` and its best candidate, if any."""
    unmatched = facilities.select("ccn", "name", "zip5").join(links, "ccn", "left_anti")
    unmatched, org_keys = materialize_all(
        unlinked=with_facility_name_key(unmatched),
        names=get_organization_names(organizations),
    )
    nearest = find_nearest_names(
        unmatched.select(*_FACILITY_NAME_KEYS).distinct(),
        org_keys.select("zip5", "right_key", F.col("npi").alias("right_id")),
        ["zip5"],
    ).select(*_FACILITY_NAME_KEYS, "right_id", "match_score")
    nearest = materialize(
        nearest.toDF(*_FACILITY_NAME_KEYS, "best_npi", "best_score"), "nearest"
    )
    org_names = organizations.selectExpr("npi AS best_npi", "org_name AS best_org_name")
    candidate_counts = (
        org_keys.filter("right_key <> ''")
        .groupBy("zip5")
        .agg(F.sum("org_count").alias("rivals"))
    )
    skewed_keys = find_skewed_values(nearest.select("best_npi"), nearest.select("zip5"))
    near_misses = salted_join(nearest, org_names, ["best_npi"], heavy=skewed_keys)
    near_misses = salted_join(
        near_misses, candidate_counts, ["zip5"], heavy=skewed_keys
    )
    reason = (
        F.when(F.col("left_key") == "", "empty_name")
        .when(F.col("rivals").isNull(), "no_candidate")
        .otherwise("below_threshold")
    )
    return salted_join(unmatched, near_misses, _FACILITY_NAME_KEYS, "left").select(
        "ccn",
        F.col("name").alias("facility_name"),
        "zip5",
        reason.alias("reason"),
        F.coalesce("rivals", F.lit(0)).alias("candidate_count"),
        "best_npi",
        "best_org_name",
        "best_score",
    )


def sample_links_by_stratum(
    facilities: DataFrame, links: DataFrame, per_stratum: int = 10
) -> DataFrame:
    """Sample up to `per_stratum` links per category and score band, with sampling weights.

    Links are ordered by the SHA-256 of the CCN, which keeps the sample stable between builds.
    """
    score = F.col("match_score")
    band = (
        F.when(score == 100, "exact")
        .when(score >= HIGH_CONFIDENCE, "high")
        .otherwise("low")
    )
    stratified = links.join(facilities, "ccn").select(
        "ccn",
        "npi",
        score,
        F.struct("category", band.alias("score_band")).alias("stratum"),
    )
    stratum_sizes = stratified.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    sampled = top_n_per_key(
        stratified, ["stratum"], [F.sha2("ccn", 256)], per_stratum, "place"
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sampled.join(stratum_sizes, "stratum").select(
        "ccn", "npi", "match_score", "stratum.*", "stratum_size", weight.alias("weight")
    )
