"""Coverage report: record counts for a build and known gaps in the public data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespine.functions.fields import (
    TIN_PRESENT,
    TIN_SUPPRESSED,
    is_individual,
    is_organization,
)

# Report text for the two permanent gaps in the public sources.
KNOWN_GAPS = {
    "GAP_tin_per_npi": "NOT PUBLIC (confidential / <UNAVAIL>)",
    "GAP_claim_level_rendering_attending": "NOT PUBLIC (claims are PHI)",
}


def coverage_report(
    providers: DataFrame,
    taxonomies: DataFrame,
    reassignments: DataFrame,
    facilities: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Return ten counts and the known gaps as `metric`/`value` rows, scanning each table once."""
    row_count = F.count("*")
    table_counts = [
        providers.agg(
            row_count.alias("npi_total"),
            F.count_if(is_individual()).alias("npi_type1"),
            F.count_if(is_organization()).alias("npi_type2"),
            F.count_if(F.col("tin_status") == TIN_PRESENT).alias("npi_with_tin"),
            F.count_if(F.col("tin_status") == TIN_SUPPRESSED).alias(
                "npi_tin_suppressed"
            ),
        ),
        taxonomies.agg(row_count.alias("taxonomy_edges")),
        reassignments.agg(row_count.alias("reassignment_edges")),
        facilities.agg(row_count.alias("ccn_total")),
        links.agg(row_count.alias("ccn_npi_bridged")),
    ]
    counts_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_counts
    )
    metrics = {name: F.sum(name) for name in counts_df.columns}
    metrics["ccn_unbridged"] = metrics["ccn_total"] - metrics["ccn_npi_bridged"]
    metrics.update({name: F.lit(text) for name, text in KNOWN_GAPS.items()})
    summary_df = counts_df.agg(
        *[value.cast("string").alias(name) for name, value in metrics.items()]
    )
    return summary_df.unpivot([], list(metrics), "metric", "value")
