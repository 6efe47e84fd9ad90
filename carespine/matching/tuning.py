"""Metrics for tuning the match threshold: coverage, ambiguity, precision and recall.

Pairs are scored once. The metrics for each threshold are then summed from a histogram of integer
scores, which has at most 101 rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.names import name_key
from carespine.functions.similarity import indel_distance, whole_score
from carespine.matching.labels import build_labelled_pairs
from carespine.operators.nearest import find_nearest_names
from carespine.plans.bridge import (
    HIGH_CONFIDENCE,
    best_npi,
    with_facility_name_key,
    get_organization_names,
)
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize, materialize_all

MAX_SCORE = 100


def match_threshold_sweep(
    spark: SparkSession, data_dir: str, lowest: int = 75
) -> DataFrame:
    """Show how facility coverage and ambiguity change with the match threshold."""
    model = ProviderModel(spark, data_dir)
    return compute_coverage_by_threshold(
        model.facilities(), model.organizations(), lowest
    )


def review_threshold_curve(
    spark: SparkSession, data_dir: str, lowest: int = 50
) -> DataFrame:
    """Measure each threshold's precision and recall against manual labels and flag the best F1."""
    model = ProviderModel(spark, data_dir)
    providers = model.providers("org_name")
    pairs = build_labelled_pairs(
        model.source("link_reviews"), model.facilities(), providers
    )
    return compute_accuracy_by_threshold(pairs, lowest)


def bridge_coverage_by_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break facility match coverage down by state and facility category, with subtotals."""
    model = ProviderModel(spark, data_dir)
    return compute_coverage_by_group(model.facilities(), model.stored_facility_links())


def compute_coverage_by_threshold(
    facilities: DataFrame, organizations: DataFrame, lowest: int = 75
) -> DataFrame:
    """Count matched, unmatched and ambiguous facilities and linked NPIs per threshold >= `lowest`."""
    keys = ["zip5", "left_key"]
    facility_counts, org_names = materialize_all(
        facility_names=with_facility_name_key(facilities).groupBy(*keys).count(),
        organization_names=get_organization_names(organizations).withColumnRenamed(
            "npi", "right_id"
        ),
    )
    top_two = find_nearest_names(
        facility_counts.select(keys), org_names, ["zip5"], 2, lowest
    )
    top_two = top_two.withColumnRenamed("right_id", "npi")
    is_runner_up = (F.col("place") == 2) | (F.col("org_count") > 1)
    outcomes = top_two.groupBy(*keys).agg(
        best_npi().alias("npi"),
        F.max("whole_score").alias("best"),
        F.max(F.when(is_runner_up, F.col("whole_score"))).alias("second"),
    )
    outcomes = materialize(outcomes.join(facility_counts, keys), "match-outcomes")

    npi_scores = outcomes.groupBy("npi").agg(F.max("best").alias("best"))
    score_counts = (
        outcomes.selectExpr("best", "count", "0L", "0L")
        .union(outcomes.selectExpr("second", "0L", "count", "0L"))
        .union(npi_scores.selectExpr("best", "0L", "0L", "1L"))
        .toDF("whole_score", "bridged", "ambiguous", "linked_npis")
    )
    unbridged = (facilities.count() - F.col("bridged")).alias("unbridged")
    totals = sum_by_threshold(score_counts, lowest)
    return totals.select("threshold", "bridged", unbridged, "ambiguous", "linked_npis")


def compute_accuracy_by_threshold(pairs: DataFrame, lowest: int = 50) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per integer threshold >= `lowest`."""
    name_keys = pairs.select(
        "label",
        name_key("name").alias("left_key"),
        name_key("org_name").alias("right_key"),
    )
    total_length = F.length("left_key") + F.length("right_key")
    score = F.when(
        F.expr("left_key <> '' AND right_key <> ''"),
        whole_score(F.col("distance"), total_length),
    )
    histogram = (
        name_keys.withColumn("distance", indel_distance("left_key", "right_key"))
        .groupBy(score.alias("whole_score"))
        .agg(
            F.count_if("label").alias("true_pos"),
            F.count_if(~F.col("label")).alias("false_pos"),
        )
    )
    histogram = materialize(histogram, "score-histogram")
    positives, negatives = (
        histogram.agg(F.sum("true_pos"), F.sum("false_pos")).fillna(0).first()
    )

    true_pos = F.col("true_pos")
    false_pos = F.col("false_pos")
    f1 = F.try_divide(2 * true_pos, true_pos + false_pos + positives)
    totals = sum_by_threshold(histogram, lowest)
    best = totals.agg(
        F.max_by("threshold", F.struct(F.coalesce(f1, F.lit(0.0)), "threshold"))
    )
    return totals.select(
        "*",
        (positives - true_pos).alias("false_neg"),
        (negatives - false_pos).alias("true_neg"),
        F.try_divide(true_pos, true_pos + false_pos).alias("precision"),
        F.try_divide(true_pos, F.lit(positives)).alias("recall"),
        f1.alias("f1"),
        (F.col("threshold") == best.scalar()).alias("is_best"),
    )


def sum_by_threshold(counts: DataFrame, lowest: int) -> DataFrame:
    """For each `threshold`, sum the measure columns over rows with `whole_score` at or above it."""
    measures = [column for column in counts.columns if column != "whole_score"]
    zero_counts = counts.sparkSession.range(
        lowest, MAX_SCORE + 1, numPartitions=1
    ).select(
        F.col("id").cast("int").alias("whole_score"),
        *[F.lit(0).alias(name) for name in measures]
    )
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    return (
        counts.filter(F.col("whole_score") >= lowest)
        .unionByName(zero_counts)
        .groupBy("whole_score")
        .agg(*sum_exprs)
        .withColumn("threshold", F.explode(F.sequence(F.lit(lowest), "whole_score")))
        .groupBy("threshold")
        .agg(*sum_exprs)
    )


def compute_coverage_by_group(facilities: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate match coverage by state and category, with subtotals and a grand total."""
    scored = facilities.join(links.select("ccn", "match_score"), "ccn", "left")
    measures = [
        F.count("*").alias("facility_count"),
        F.count("match_score").alias("bridged"),
        F.count_if(F.col("match_score") >= HIGH_CONFIDENCE).alias("high_confidence"),
        F.try_divide(F.count("match_score"), F.count("*")).alias("bridged_share"),
        F.avg("match_score").alias("mean_score"),
    ]
    grain = F.get(
        F.lit(["state_category", "state", "category"]), F.grouping_id().cast("int")
    )
    subtotals = scored.groupingSets(
        [["state", "category"], ["state"], ["category"]], "state", "category"
    ).agg(grain.alias("grain"), *measures)
    # A grouping set yields no row for empty input, so aggregate the grand total separately.
    total = scored.agg(F.lit("total").alias("grain"), *measures)
    return subtotals.unionByName(total, allowMissingColumns=True).select(
        "grain", "state", "category", *total.columns[1:]
    )
