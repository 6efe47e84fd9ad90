"""Link facilities to organizations by name, since no public file provides a facility's NPI.

Names are compared once per distinct block and name key, regardless of how many records share them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.functions.names import match_name, name_key
from carespine.operators.joins import many_to_many_join, salted_join
from carespine.operators.name_join import (
    PreparedLeftNames,
    prepare_left,
    prepare_right,
    join_similar_names,
)
from carespine.operators.skew import SkewedKeys, find_skewed_keys_from_counts
from carespine.runtime.scratch import materialize
from carespine.runtime.threads import run_in_parallel

# Minimum match scores to create a link and to accept it without manual review, respectively.
DEFAULT_THRESHOLD = 88
HIGH_CONFIDENCE = 95

FUZZY_METHOD = "name+zip5_fuzzy"
EXACT_METHOD = "name+zip5_exact"
ZIP_BLOCKING_KEYS = ("zip5",)


def with_facility_name_key(facilities: DataFrame) -> DataFrame:
    """Add the facility name key as `left_key`, for the left side of a name join."""
    return facilities.withColumn("left_key", name_key("name"))


def with_organization_name_key(organizations: DataFrame) -> DataFrame:
    """Add the organization name key as `right_key`, for the right side of a name join."""
    return organizations.withColumn("right_key", name_key("org_name"))


def get_facility_names(
    facilities: DataFrame, block: Sequence[str] = ZIP_BLOCKING_KEYS
) -> DataFrame:
    """Return the distinct facility name keys in each block."""
    return with_facility_name_key(facilities).select(*block, "left_key").distinct()


def get_organization_names(
    organizations: DataFrame, block: Sequence[str] = ZIP_BLOCKING_KEYS
) -> DataFrame:
    """Return the distinct name keys in each block, with their lowest `npi` and `org_count`."""
    return (
        with_organization_name_key(organizations)
        .groupBy(*block, "right_key")
        .agg(F.min("npi").alias("npi"), F.count("*").alias("org_count"))
    )


def match_names(
    facilities: DataFrame,
    organizations: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    block: Sequence[str] = ZIP_BLOCKING_KEYS,
) -> DataFrame:
    """Return the facility and organization name pairs per block that score at least `threshold`."""
    return join_similar_names(
        get_facility_names(facilities, block),
        get_organization_names(organizations, block),
        block,
        threshold,
    )


class PreparedFacilities(NamedTuple):
    """Materialized facilities with their name keys, reusable across multiple matches."""

    records: DataFrame
    block: Sequence[str]
    names: PreparedLeftNames
    heavy_names: SkewedKeys


def prepare_facilities(
    facilities: DataFrame, block: Sequence[str] = ZIP_BLOCKING_KEYS
) -> PreparedFacilities:
    """Precompute the facility side of `match_records`."""
    records = materialize(
        with_facility_name_key(facilities).filter("left_key <> ''"), "facilities"
    )
    return PreparedFacilities(records, block, *_prepare_names_with_skew(records, block))


def match_records(
    facilities: PreparedFacilities,
    organizations: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Like `match_names`, but return one row per record pair, with the columns of both sides.

    The inputs must not share any columns other than the blocking keys.
    """
    records, block, left_names, skewed_keys = facilities
    keyed_orgs = with_organization_name_key(organizations)
    join_keys = [*block, "right_key"]
    name_pairs = join_similar_names(
        left_names, keyed_orgs.select(join_keys).distinct(), block, threshold
    )
    matched_orgs = materialize(
        salted_join(keyed_orgs, name_pairs.drop("copies"), join_keys),
        "matched-organizations",
    )
    return many_to_many_join(
        matched_orgs, records, [*block, "left_key"], heavy_right=skewed_keys
    )


def bridge_ccn_npi(
    facilities: DataFrame,
    organizations: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    block: Sequence[str] = ZIP_BLOCKING_KEYS,
    method: str = FUZZY_METHOD,
) -> DataFrame:
    """Link each facility to the best organization name match in its block that meets `threshold`.

    Ties go to the lowest NPI. A facility has at most one link; an organization may have several.
    """
    join_keys = [*block, "left_key"]
    keyed_df = with_facility_name_key(facilities.select("ccn", "name", *block))
    (left, skewed_keys), right = run_in_parallel(
        facilities.sparkSession,
        lambda: _prepare_names_with_skew(keyed_df, block),
        lambda: prepare_right(get_organization_names(organizations, block), block),
    )
    name_pairs = join_similar_names(left, right, block, threshold)
    best_matches = name_pairs.groupBy(*join_keys).agg(
        best_npi().alias("npi"), F.max("match_score").alias("match_score")
    )
    return _select_link_columns(
        salted_join(
            keyed_df.filter("left_key <> ''"),
            best_matches,
            join_keys,
            heavy=skewed_keys,
        ),
        method,
    )


def bridge_ccn_npi_exact(facilities: DataFrame, organizations: DataFrame) -> DataFrame:
    """Link each facility to the lowest NPI in its ZIP with an identical normalized name."""
    normalized_df = facilities.select(
        "ccn", "name", "zip5", match_name("name").alias("cleaned")
    )
    npi_lookup = organizations.groupBy(
        "zip5", match_name("org_name").alias("cleaned")
    ).agg(F.min("npi").alias("npi"), F.lit(100.0).alias("match_score"))
    matched_df = salted_join(
        normalized_df.filter(F.col("cleaned") != ""), npi_lookup, ["zip5", "cleaned"]
    )
    return _select_link_columns(matched_df, EXACT_METHOD)


def best_npi() -> Column:
    """Aggregate to the `npi` with the highest `match_score`, breaking ties by lowest NPI."""
    return F.min_by("npi", F.struct(-F.col("match_score"), "npi"))


def _prepare_names_with_skew(
    keyed_df: DataFrame, block: Sequence[str]
) -> tuple[PreparedLeftNames, SkewedKeys]:
    """Prepare distinct facility names and find skewed keys from their counts to avoid a rescan."""
    join_keys = [*block, "left_key"]
    left = prepare_left(
        keyed_df.groupBy(*join_keys).agg(F.count("*").alias("copies")), block
    )
    return left, find_skewed_keys_from_counts(left.names, join_keys, "copies")


def _select_link_columns(matched_df: DataFrame, method: str) -> DataFrame:
    return matched_df.select(
        "ccn",
        F.col("name").alias("facility_name"),
        "npi",
        "match_score",
        F.lit(method).alias("match_method"),
    )
