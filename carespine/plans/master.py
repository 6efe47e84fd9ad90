"""Master table: providers enriched with their taxonomies, billing relationships and facilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespine.operators.rollup import (
    DistinctCount,
    DistinctList,
    OrderedList,
    attach_rollups,
    roll_up,
)
from carespine.runtime.threads import run_in_parallel

PRIMARY_MARK = "*"


def master(
    providers: DataFrame,
    taxonomies: DataFrame,
    reassignments: DataFrame,
    links: DataFrame,
    trusted_unique: bool = False,
) -> DataFrame:
    """Join the four rollups to the provider dimension without dropping or duplicating rows.

    With `trusted_unique`, `providers` was not deduplicated and may repeat an NPI any number of times.
    """
    rollups = run_in_parallel(
        providers.sparkSession,
        # Use a sort-merge join: this has a row for nearly every NPI despite its small compressed size.
        lambda: roll_up_taxonomies(taxonomies).hint("merge"),
        lambda: roll_up_outgoing_reassignments(reassignments),
        lambda: roll_up_incoming_reassignments(reassignments),
        lambda: roll_up_facilities(links),
    )
    return attach_rollups(providers, rollups, "npi", may_repeat=trusted_unique)


def roll_up_taxonomies(taxonomies: DataFrame) -> DataFrame:
    """Collect each NPI's codes in slot order, flagging primary ones, and count distinct codes."""
    primary_suffix = F.when(F.col("is_primary"), PRIMARY_MARK).otherwise("")
    labeled_df = taxonomies.withColumn(
        "label", F.concat("taxonomy_code", primary_suffix)
    )
    measures = [
        OrderedList("all_taxonomies", "label", by="slot"),
        DistinctCount("taxonomy_count", "taxonomy_code"),
    ]
    return roll_up(labeled_df, "npi", measures)


def roll_up_outgoing_reassignments(reassignments: DataFrame) -> DataFrame:
    """Aggregate the organizations that each individual may bill under."""
    resolved_df = reassignments.filter("bill_npi IS NOT NULL").withColumnRenamed(
        "ind_npi", "npi"
    )
    measures = [
        DistinctList("reassigns_to_billing_npis", "bill_npi"),
        DistinctList("reassigns_to_billing_orgs", "bill_org_name"),
        DistinctCount("reassignment_out_count", "bill_npi"),
    ]
    return roll_up(resolved_df, "npi", measures)


def roll_up_incoming_reassignments(reassignments: DataFrame) -> DataFrame:
    """Aggregate the individuals who may bill under each billing organization."""
    resolved_df = reassignments.filter("ind_npi IS NOT NULL").withColumnRenamed(
        "bill_npi", "npi"
    )
    measures = [
        DistinctList("receives_reassignment_from_npis", "ind_npi"),
        DistinctCount("reassignment_in_count", "ind_npi"),
    ]
    return roll_up(resolved_df, "npi", measures)


def roll_up_facilities(links: DataFrame) -> DataFrame:
    """Collect each organization's facility CCNs, names and match scores, all ordered by CCN."""
    scored_df = links.withColumn("score_text", F.col("match_score").cast("string"))
    measures = [
        OrderedList("linked_ccns", "ccn", by="ccn"),
        OrderedList("linked_ccn_names", "facility_name", by="ccn"),
        OrderedList("ccn_match_scores", "score_text", by="ccn"),
    ]
    return roll_up(scored_df, "npi", measures)
