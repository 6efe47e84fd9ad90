"""Common lookups and extracts that read only from a published folder.

They need a build's output but none of its source files. Nothing is built, matched or written to
the folder; each lookup is a pruned scan of the tables that it declares.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.directory import lookups
from carespine.plans.jobs import ensure_current_build
from carespine.plans.publishing import MAX_SHEET_ROWS, write_sheet_extracts
from carespine.runtime.threads import parallel_map
from carespine.sources.published import read_published


class Lookup(NamedTuple):
    """A lookup query. `answer` takes the published `tables` in order, then keyword parameters."""

    answer: Callable[..., DataFrame]
    tables: tuple[str, ...] = ("master",)


LOOKUPS = {
    "orgs_by_state": Lookup(lookups.count_organizations),
    "providers_by_primary_taxonomy": Lookup(lookups.with_primary_taxonomy),
    "bridged_providers": Lookup(lookups.with_facilities),
    "state_organizations": Lookup(lookups.in_state),
    "high_confidence_links": Lookup(
        lookups.trusted_links, ("bridge_ccn_npi", "dim_npi")
    ),
    "active_providers": Lookup(lookups.active_entries),
}

REPORT_COLUMNS = (
    "lookup npi ccn state org_count entity_type org_name individual_name city zip5 "
    "primary_taxonomy all_taxonomies taxonomy_count linked_ccns ccn_match_scores "
    "facility_name match_score"
).split()


def query_published_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the build unless `out_dir` is up to date, then run every lookup against it."""
    return all_lookups(spark, ensure_current_build(spark, data_dir, out_dir).out_dir)


def run_lookup(
    spark: SparkSession, published_dir: str, name: str, **parameters: object
) -> DataFrame:
    """Run one of the `LOOKUPS`. If a required table is missing, the error names it."""
    query_fn, tables = LOOKUPS[name]
    return query_fn(
        *[read_published(spark, published_dir, table) for table in tables], **parameters
    )


def all_lookups(spark: SparkSession, published_dir: str) -> DataFrame:
    """Run every lookup with its default parameters and union the results."""

    def run_labelled_lookup(name: str) -> DataFrame:
        return run_lookup(spark, published_dir, name).withColumn("lookup", F.lit(name))

    results = parallel_map(spark, run_labelled_lookup, LOOKUPS)
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )
    return combined.select(REPORT_COLUMNS)


def extract_sheets(
    spark: SparkSession,
    published_dir: str,
    out_dir: str,
    row_limit: int = MAX_SHEET_ROWS - 1,
) -> DataFrame:
    """Export the published master to `out_dir` as spreadsheet-sized CSVs and list the files."""
    return write_sheet_extracts(
        read_published(spark, published_dir, "master"), out_dir, row_limit
    )
