"""Recover missing or invalid enrollment NPIs by matching on name and state.

Reassignments for these enrollments do not resolve to a provider, so the master table omits them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import (
    INDIVIDUAL,
    NPI_DIGITS,
    ORGANIZATION,
    blank_to_null,
    is_active,
    is_digits,
    is_non_empty,
    is_individual,
    person_name,
)
from carespine.functions.names import name_key
from carespine.operators.joins import lookup_join, many_to_many_join
from carespine.operators.name_join import join_similar_names
from carespine.plans.bridge import DEFAULT_THRESHOLD
from carespine.plans.model import ProviderModel
from carespine.runtime.scratch import materialize

# Maps the first letter of an enrollment ID to its entity type.
ENROLLMENT_TYPES = {"I": INDIVIDUAL, "O": ORGANIZATION}

_BLOCKING_KEYS = ["entity_type", "state"]


def recover_enrollment_npis(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Suggest an NPI for each enrollment without a valid one, and count affected reassignments."""
    model = ProviderModel(spark, data_dir)
    sources = model.source("enrollments"), model.source("reassignments")
    return suggest_npis(*sources, model.providers("state"), threshold)


def suggest_npis(
    enrollments: DataFrame,
    reassignments: DataFrame,
    providers: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return one row per enrollment ID that has a record whose NPI is not ten digits.

    Names are matched against providers of the same entity type and state. `match_score` is the
    best score, `best_count` is the number of NPIs with that score, and `suggested_npi` is set only
    if the best match is unique. `reassignment_count` is the number of distinct reassignments that
    reference the ID.
    """
    invalid = materialize(_get_invalid_npi_names(enrollments), "damaged-enrollments")
    candidates = providers.filter(is_active() & is_non_empty("state"))
    candidates = candidates.groupBy(
        *_BLOCKING_KEYS, _entity_name_key(F.col("individual_name")).alias("right_key")
    )
    candidates = candidates.agg(
        F.min("npi").alias("npi"), F.count("*").alias("holders")
    )
    join_keys = [*_BLOCKING_KEYS, "left_key"]
    pairs = join_similar_names(
        invalid.select(join_keys).distinct(), candidates, _BLOCKING_KEYS, threshold
    )

    best_matches = (
        many_to_many_join(invalid, materialize(pairs, "name-pairs"), join_keys)
        .select("enrlmt_id", "match_score", "npi", "holders")
        .distinct()
        .groupBy("enrlmt_id", "match_score")
        .agg(F.sum("holders").alias("holders"), F.min("npi").alias("npi"))
        .groupBy("enrlmt_id")
        .agg(F.max(F.struct("match_score", "holders", "npi")).alias("best"))
    )
    ids = materialize(invalid.select("enrlmt_id").distinct(), "damaged-ids")
    return (
        ids.join(best_matches, "enrlmt_id", "left")
        .join(_count_reassignments(reassignments, ids), "enrlmt_id", "left")
        .selectExpr(
            "enrlmt_id",
            "IF(best.holders = 1, best.npi, NULL) AS suggested_npi",
            "best.match_score",
            "coalesce(best.holders, 0) AS best_count",
            "coalesce(count, 0) AS reassignment_count",
        )
    )


def _entity_name_key(individual_name: Column) -> Column:
    return name_key(
        F.when(is_individual(), individual_name).otherwise(F.col("org_name"))
    )


def _get_invalid_npi_names(enrollments: DataFrame) -> DataFrame:
    type_cases = [
        F.when(F.col("enrlmt_id").startswith(prefix), entity_type)
        for prefix, entity_type in ENROLLMENT_TYPES.items()
    ]
    typed = enrollments.withColumn("entity_type", F.coalesce(*type_cases))
    invalid = typed.filter(is_active() & ~is_digits(F.col("npi"), NPI_DIGITS))
    key = _entity_name_key(person_name("first_name", "last_name")).alias("left_key")
    state = F.col("state_cd").alias("state")
    return invalid.select("enrlmt_id", "entity_type", state, key).distinct()


def _count_reassignments(reassignments: DataFrame, ids: DataFrame) -> DataFrame:
    id_pair = F.array(
        blank_to_null("reasgn_bnft_enrlmt_id"), blank_to_null("rcv_bnft_enrlmt_id")
    )
    exploded = reassignments.select(
        id_pair.alias("ends"), F.explode(id_pair).alias("enrlmt_id")
    )
    return (
        lookup_join(exploded, ids, ["enrlmt_id"])
        .distinct()
        .groupBy("enrlmt_id")
        .count()
    )
