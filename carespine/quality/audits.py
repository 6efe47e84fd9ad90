"""Audits of source data that is ambiguous or cannot be resolved by the build."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespine.functions.fields import (
    blank_to_null,
    is_active,
    is_non_empty,
    is_individual,
    is_organization,
)
from carespine.functions.slots import (
    code_column,
    present_slots,
    slot_codes,
    switch_column,
)
from carespine.operators.joins import salted_join
from carespine.operators.skew import find_skewed_keys, find_skewed_values
from carespine.plans.model import ProviderModel
from carespine.plans.tables import select_reassignment_ids
from carespine.sources.tables import read_table


def taxonomy_slot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List providers with taxonomy slot issues that make their primary taxonomy unreliable."""
    return find_taxonomy_slot_issues(read_table(spark, data_dir, "npi_registry"))


def reassignment_resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reassignments by the NPI resolution status of their two enrollment IDs."""
    return count_resolution_statuses(
        read_table(spark, data_dir, "enrollments"),
        read_table(spark, data_dir, "reassignments"),
    )


def enrollment_registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each enrolled NPI for a missing, deactivated or conflicting registry record."""
    model = ProviderModel(spark, data_dir)
    return reconcile_enrollments(model.source("enrollments"), model.providers("state"))


def find_taxonomy_slot_issues(registry: DataFrame) -> DataFrame:
    """Return one row per NPI and `issue`, with the affected row count in `source_rows`."""
    slots = present_slots(registry.columns)
    code_bits = [
        f"IF({code_column(slot)} <> '', {1 << (slot - 1)}, 0)" for slot in slots
    ]
    primary_bits = [
        f"IF({switch_column(slot)} = 'Y', {1 << (slot - 1)}, 0)" for slot in slots
    ]
    # `filled` (has a code) and `marked` (flagged primary) are bitmasks; bit i - 1 is slot i.
    slot_masks = registry.select(
        "npi",
        is_active().alias("active"),
        F.expr(" | ".join(["0", *code_bits])).alias("filled"),
        F.expr(" | ".join(["0", *primary_bits])).alias("marked"),
        F.size(F.array_except(slot_codes(slots), F.lit(["", None]))).alias(
            "distinct_codes"
        ),
    )
    rules = {
        "no_code": "active AND filled = 0",
        "no_primary": "filled <> 0 AND (filled & marked) = 0",
        "several_primary": "bit_count(filled & marked) > 1",
        "primary_without_code": "(marked & ~filled) <> 0",
        "repeated_code": "distinct_codes < bit_count(filled)",
        "slot_gap": "(filled & (filled + 1)) <> 0",
    }
    issues = F.array(
        *[F.when(F.expr(condition), issue) for issue, condition in rules.items()]
    )
    return (
        slot_masks.select("npi", F.explode(issues).alias("issue"))
        .filter("issue IS NOT NULL")
        .groupBy("npi", "issue")
        .agg(F.count("*").alias("source_rows"))
    )


def count_resolution_statuses(
    enrollments: DataFrame, reassignments: DataFrame
) -> DataFrame:
    """Count source rows and distinct links for each pair of enrollment ID statuses.

    An ID's status is 'blank', 'unknown' (not in the enrollments), 'no_npi', 'resolved' (one NPI)
    or 'ambiguous' (multiple NPIs).
    """
    npi_count = F.count_distinct(blank_to_null("npi"))
    status = (
        F.when(npi_count == 0, "no_npi")
        .when(npi_count == 1, "resolved")
        .otherwise("ambiguous")
    )
    statuses = enrollments.groupBy("enrlmt_id").agg(status)
    status_columns = {
        "reasgn_enrollment_id": "ind_status",
        "rcv_enrollment_id": "bill_status",
    }
    ids = select_reassignment_ids(reassignments)
    skewed_keys = find_skewed_values(*[ids.select(key) for key in status_columns])
    resolved = ids.groupBy(*status_columns).count()
    for key, name in status_columns.items():
        resolved = salted_join(
            resolved, statuses.toDF(key, name), [key], "left", heavy=skewed_keys
        )
    status_exprs = [
        F.coalesce(
            name, F.when(F.col(key).isNull(), "blank").otherwise("unknown")
        ).alias(name)
        for key, name in status_columns.items()
    ]
    return resolved.groupBy(*status_exprs).agg(
        F.sum("count").alias("source_rows"), F.count("*").alias("distinct_links")
    )


def reconcile_enrollments(enrollments: DataFrame, providers: DataFrame) -> DataFrame:
    """Count enrollments, entities and states per enrolled NPI and report the first conflict."""
    enrolled = enrollments.filter(is_non_empty("npi"))
    unpivoted = (
        enrolled.unpivot(
            "npi", ["enrlmt_id", "pecos_asct_cntl_id", "state_cd"], "field", "value"
        )
        .withColumn("value", blank_to_null("value"))
        .distinct()
    )
    registry = providers.select(
        "npi", "entity_type", "state", F.lit(True).alias("registered")
    )

    def get_field_value(field: str) -> Column:
        return F.when(F.col("field") == field, F.col("value"))

    id_prefix = F.substring(get_field_value("enrlmt_id"), 1, 1)
    type_conflict = (is_individual() & (id_prefix == "O")) | (
        is_organization() & (id_prefix == "I")
    )
    status = (
        F.when(F.count("registered") == 0, "not_in_registry")
        .when(~F.bool_or(is_active()), "inactive")
        .when(F.bool_or(type_conflict), "type_conflict")
        .when(
            F.bool_and(get_field_value("state_cd") != F.col("state")), "state_conflict"
        )
        .otherwise("ok")
    )
    return (
        salted_join(
            unpivoted,
            registry,
            ["npi"],
            "left",
            heavy=find_skewed_keys(enrolled, ["npi"]),
        )
        .groupBy("npi")
        .agg(
            F.count(get_field_value("enrlmt_id")).alias("enrollment_count"),
            F.count(get_field_value("pecos_asct_cntl_id")).alias("entity_count"),
            F.count(get_field_value("state_cd")).alias("state_count"),
            status.alias("status"),
        )
    )
