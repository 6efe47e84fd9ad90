"""Fellegi-Sunter match weights for facility links, estimated without labels.

Expectation maximization needs only the number of candidate pairs per agreement pattern. Those
eight counts are computed from products of group sizes, so the pairs are never materialized.
"""

import math
from collections.abc import Mapping
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import address_key
from carespine.functions.names import name_key, tokenize_name
from carespine.operators.joins import salted_join
from carespine.plans.bridge import DEFAULT_THRESHOLD, match_names
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize
from carespine.runtime.threads import run_in_parallel

FIELDS = ("name", "first_word", "address")
ITERATIONS = 20
START_MATCH_SHARE = 0.01
START_M = 0.9
START_U = 0.1

# An agreement pattern has one flag per field, true if the pair agrees on that field.
Pattern = tuple[bool, ...]
PATTERNS = list(product([False, True], repeat=len(FIELDS)))


def learned_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's agreement rate among matches (`m_prob`) and non-matches (`u_prob`)."""
    counts = count_agreement_patterns(
        *ProviderModel(spark, data_dir).stored_match_sides()
    )
    match_share, m_probs, u_probs = estimate_weights(counts)
    weights = pa.table(
        {
            "field": FIELDS,
            "agree_count": _agreement_totals(counts),
            "m_prob": m_probs,
            "u_prob": u_probs,
        }
    )
    return spark.createDataFrame(weights).withColumn("match_share", F.lit(match_share))


def count_agreement_patterns(
    facilities: DataFrame,
    organizations: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> dict[Pattern, int]:
    """Count facility-organization pairs by exact agreement pattern, blocking on ZIP."""
    left, right, name_matches = run_in_parallel(
        facilities.sparkSession,
        lambda: _value_counts(facilities, "left", "name", "addr"),
        lambda: _value_counts(organizations, "right", "org_name", "addr1"),
        lambda: match_names(facilities, organizations, threshold),
    )
    flag_columns = ["by_word", "by_address"]
    value_columns = ["zip5", "word", "address"]
    join_keys = [*flag_columns, *value_columns]
    any_name_counts = (
        left.groupBy(*join_keys)
        .agg(F.sum("left_count").alias("left_count"))
        .join(
            right.groupBy(*join_keys).agg(F.sum("right_count").alias("right_count")),
            join_keys,
        )
    )
    similar_name_counts = salted_join(left, name_matches, ["zip5", "left_key"]).join(
        right, [*join_keys, "right_key"]
    )
    pair_count = F.sum(F.col("left_count") * F.col("right_count"))
    totals = (
        any_name_counts.groupBy(F.lit(False), *flag_columns)
        .agg(pair_count)
        .union(similar_name_counts.groupBy(F.lit(True), *flag_columns).agg(pair_count))
    )
    return _exact_patterns({tuple(row[:-1]): row[-1] for row in totals.collect()})


def estimate_weights(
    counts: Mapping[Pattern, int],
) -> tuple[float, list[float], list[float]]:
    """Estimate the match share and each field's m and u probabilities, with add-one smoothing."""
    match_share = START_MATCH_SHARE
    m_probs = [START_M] * len(FIELDS)
    u_probs = [START_U] * len(FIELDS)
    for _ in range(ITERATIONS):
        matches, non_matches = {}, {}
        for pattern, count in counts.items():
            joint_prob = match_share * _likelihood(pattern, m_probs)
            posterior = joint_prob / (
                joint_prob + (1 - match_share) * _likelihood(pattern, u_probs)
            )
            matches[pattern], non_matches[pattern] = count * posterior, count * (
                1 - posterior
            )
        m_probs = _agreement_rates(matches)
        u_probs = _agreement_rates(non_matches)
        match_share = (sum(matches.values()) + 1) / (sum(counts.values()) + 2)
    return match_share, m_probs, u_probs


def _value_counts(
    records: DataFrame, side: str, name_column: str, street_column: str
) -> DataFrame:
    """Count records by ZIP, name key and each subset of the two exact-match fields."""
    flag_values = F.explode(F.lit([False, True]))
    keyed = records.select(
        "zip5",
        name_key(name_column).alias(f"{side}_key"),
        F.get(tokenize_name(name_column), 0).alias("word"),
        address_key(street_column).alias("address"),
    )
    return (
        materialize(keyed, f"{side}-fields")
        .withColumn("by_word", flag_values)
        .withColumn("by_address", flag_values)
        .filter("word IS NOT NULL AND (address <> '' OR NOT by_address)")
        .groupBy(
            "zip5",
            f"{side}_key",
            "by_word",
            "by_address",
            F.expr("IF(by_word, word, '') AS word"),
            F.expr("IF(by_address, address, '') AS address"),
        )
        .agg(F.count("*").alias(f"{side}_count"))
    )


def _exact_patterns(inclusive_counts: Mapping[Pattern, int]) -> dict[Pattern, int]:
    """Convert counts of pairs agreeing on at least the flagged fields to exact pattern counts."""
    exact_counts: dict[Pattern, int] = {}
    for pattern in sorted(PATTERNS, key=sum, reverse=True):
        supersets = [
            other
            for other in exact_counts
            if all(a >= b for a, b in zip(other, pattern))
        ]
        exact_counts[pattern] = inclusive_counts.get(pattern, 0) - sum(
            exact_counts[other] for other in supersets
        )
    return exact_counts


def _likelihood(pattern: Pattern, rates: list[float]) -> float:
    return math.prod(
        rate if agrees else 1 - rate for agrees, rate in zip(pattern, rates)
    )


def _agreement_totals(weights: Mapping[Pattern, float]) -> list[float]:
    return [
        sum(weight for pattern, weight in weights.items() if pattern[field_index])
        for field_index in range(len(FIELDS))
    ]


def _agreement_rates(weights: Mapping[Pattern, float]) -> list[float]:
    return [
        (count + 1) / (sum(weights.values()) + 2)
        for count in _agreement_totals(weights)
    ]
