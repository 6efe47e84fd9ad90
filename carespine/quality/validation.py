"""Validate the four sources against format rules and quarantine invalid rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import (
    NPI_DIGITS,
    TIN_PRESENT,
    is_active,
    is_digits,
    is_non_empty,
    null_to_empty,
    tin_status,
    zip5,
)
from carespine.operators.joins import salted_join
from carespine.runtime.threads import parallel_map
from carespine.sources.sinks import resolve_output_folder, write_output
from carespine.sources.tables import BUILD_SOURCES, read_table

# Expected unique key for each source that has one.
SOURCE_KEYS = {"npi_registry": "npi", "facilities": "prvdr_num"}

CCN_LENGTH = 6


def validate_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count failures per source and format rule, and quarantine the invalid rows."""
    sources = {name: read_table(spark, data_dir, name) for name in BUILD_SOURCES}
    return validate_source_tables(spark, sources, resolve_output_folder(spark, out_dir))


def validate_source_tables(
    spark: SparkSession, sources: Mapping[str, DataFrame], out_dir: str
) -> DataFrame:
    """Return the `checked_rows` and `failed_rows` counts for each source and rule.

    Invalid rows are written to `<source>_quarantine` with all their columns plus `failed_rules`.
    They are not removed from the sources.
    """
    reports = parallel_map(
        spark, lambda name: _validate_source(name, sources[name], out_dir), sources
    )
    return reduce(DataFrame.unionByName, reports)


def get_failure_rules(source: str) -> dict[str, Column]:
    """Return a source's row-level rules as a mapping from rule name to failure condition."""
    is_invalid_npi = ~is_digits(F.col("npi"), NPI_DIGITS)
    match source:
        case "npi_registry":
            return {
                "npi_format": is_invalid_npi,
                "zip_format": _is_invalid_zip("zip"),
                "entity_type": is_non_empty("entity_type") & ~is_active(),
                "tin_present": tin_status("ein") == TIN_PRESENT,
            }
        case "enrollments":
            has_valid_prefix = _starts_with("enrlmt_id", "I") | _starts_with(
                "enrlmt_id", "O"
            )
            return {"npi_format": is_invalid_npi, "id_format": ~has_valid_prefix}
        case "reassignments":
            is_from_individual = _starts_with("reasgn_bnft_enrlmt_id", "I")
            return {
                "id_format": ~(
                    is_from_individual & _starts_with("rcv_bnft_enrlmt_id", "O")
                )
            }
        case "facilities":
            return {
                "zip_format": _is_invalid_zip("zip_cd"),
                "ccn_format": F.length(null_to_empty("prvdr_num")) != CCN_LENGTH,
            }
    raise ValueError(f"no rules for source {source}")


def _validate_source(source: str, df: DataFrame, out_dir: str) -> DataFrame:
    rules, checked_df = get_failure_rules(source), df
    if source in SOURCE_KEYS:
        checked_df = with_duplicate_counts(df, SOURCE_KEYS[source])
        rules["key_repeated"] = F.col("repeat_count").isNotNull()

    failed_rules = F.array_compact(
        F.array(*[F.when(cond, rule) for rule, cond in rules.items()])
    )
    invalid_df = checked_df.filter(reduce(lambda acc, cond: acc | cond, rules.values()))
    quarantine_df = write_output(
        invalid_df.select(*df.columns, failed_rules.alias("failed_rules")),
        out_dir,
        f"{source}_quarantine",
    )
    counts = [
        F.count_if(F.array_contains("failed_rules", rule)).alias(rule) for rule in rules
    ]
    return (
        quarantine_df.agg(*counts)
        .unpivot([], list(rules), "rule", "failed_rows")
        .select(
            F.lit(source).alias("source_table"),
            "rule",
            F.lit(df.count()).cast("long").alias("checked_rows"),
            "failed_rows",
        )
    )


def with_duplicate_counts(df: DataFrame, key: str) -> DataFrame:
    """Add `repeat_count`, the number of source rows sharing each key, or null for unique keys."""
    counts = df.groupBy(key).agg(F.count("*").alias("repeat_count"))
    return salted_join(
        df, counts.filter("repeat_count > 1"), [key], "left", from_files=True
    )


def _is_invalid_zip(column: str) -> Column:
    return is_non_empty(column) & ~is_digits(zip5(column), 5)


def _starts_with(column: str, prefix: str) -> Column:
    return null_to_empty(column).startswith(prefix)
