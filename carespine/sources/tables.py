"""Schemas and readers for source tables landed as `<folder>/<table>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from carespine.runtime.files import join_path
from carespine.sources.layouts import (
    ENROLLMENT_HEADERS,
    FACILITY_HEADERS,
    REASSIGNMENT_HEADERS,
    REGISTRY_HEADERS,
)


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{column}` string" for column in columns)


BUILD_SOURCES = ("npi_registry", "enrollments", "reassignments", "facilities")

SCHEMAS = {
    "npi_registry": build_string_schema(REGISTRY_HEADERS),
    "enrollments": build_string_schema(ENROLLMENT_HEADERS),
    "reassignments": build_string_schema(REASSIGNMENT_HEADERS),
    "facilities": build_string_schema(FACILITY_HEADERS),
    "registry_updates": (
        "update_id bigint, updated_at timestamp, received_at timestamp, "
        + build_string_schema(REGISTRY_HEADERS)
    ),
    "registry_lines": "file_name string, line_no bigint, line_text string",
    "inpatient_services": (
        "ccn string, data_year int, drg_code string, discharges int, avg_payment decimal(12,2)"
    ),
    "nonprofit_filings": (
        "ein string, tax_year int, filer_name string, city string, state string, zip string"
    ),
    "payer_claims": (
        "claim_id bigint, received_at timestamp, service_date date, billing_npi string, "
        "billing_tin string, rendering_npi string, attending_npi string, paid_amount decimal(12,2)"
    ),
    "link_reviews": (
        "review_id bigint, ccn string, npi string, is_match boolean, reviewed_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a single file or a folder of files."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)
