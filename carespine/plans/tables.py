"""The four tables that come straight from the sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespine.functions.fields import (
    ENTITY_LABELS,
    ORGANIZATION,
    UNKNOWN_ENTITY,
    blank_to_null,
    code_label,
    is_non_empty,
    person_name,
    tin_status,
    zip5,
)
from carespine.functions.slots import (
    present_slots,
    primary_code,
    slot_codes,
    slot_primary_flags,
)
from carespine.operators.dedup import deduplicate_by_key
from carespine.operators.edges import resolve_edges
from carespine.operators.screening import deduplicate_stored_by_key

IDENTITY_COLUMNS = (
    "npi entity_type type_label org_name individual_name is_sole_prop is_subpart parent_lbn "
    "addr1 city state zip zip5 primary_taxonomy tin_status"
).split()
REASSIGNMENT_COLUMNS = (
    "ind_npi ind_name reasgn_enrollment_id bill_npi bill_org_name rcv_enrollment_id"
).split()


def get_identity_columns(through: str) -> list[str]:
    """The identity columns up to and including `through`."""
    return IDENTITY_COLUMNS[: IDENTITY_COLUMNS.index(through) + 1]


def identity_rows(registry: DataFrame, *carried: str) -> DataFrame:
    """The cleaned identity columns of each registry row, followed by the `carried` columns."""
    derived = {
        "npi": F.col("npi"),
        "type_label": code_label(F.col("entity_type"), ENTITY_LABELS, UNKNOWN_ENTITY),
        "individual_name": person_name("first_name", "last_name"),
        "zip5": zip5("zip"),
        "primary_taxonomy": primary_code(present_slots(registry.columns)),
        "tin_status": tin_status("ein"),
    }
    columns = [
        derived[name].alias(name) if name in derived else blank_to_null(name)
        for name in IDENTITY_COLUMNS
    ]
    return registry.select(*columns, *carried)


def dim_npi(
    registry: DataFrame, trusted_unique: bool = False, through: str = "tin_status"
) -> DataFrame:
    """The identity table: one cleaned row per NPI.

    Nothing says which of an NPI's rows is newer, so the one that sorts first is kept. A registry
    that is `trusted_unique` is not checked, which saves the table's only shuffle.

    The columns after `through` only break ties among rows that agree up to there. Leaving them out
    therefore changes no value, and spares reading their source columns.
    """
    rows = identity_rows(registry).select(get_identity_columns(through))
    return rows if trusted_unique else deduplicate_by_key(rows, ["npi"])


def dim_npi_from_files(registry: DataFrame, trusted_unique: bool = False) -> DataFrame:
    """The whole `dim_npi` of a stored registry. Rows whose NPI occurs once are seldom shuffled."""
    rows = identity_rows(registry)
    return rows if trusted_unique else deduplicate_stored_by_key(rows, ["npi"])


def dim_organizations(registry: DataFrame, through: str = "tin_status") -> DataFrame:
    """The organizations of `dim_npi`, without cleaning and shuffling the whole rows of the others.

    The entity type sorts first, so an NPI is an organization unless it has a row of a lower type.
    """
    entity_type = F.col("entity_type")
    outranked = registry.filter(
        (entity_type > "") & (entity_type < ORGANIZATION)
    ).select("npi")
    candidates = dim_npi(filter_organizations(registry), through=through)
    # Judged by its share of the files, one column looks small enough to broadcast when it is not.
    return candidates.join(outranked.distinct().hint("merge"), "npi", "left_anti")


def filter_organizations(providers: DataFrame) -> DataFrame:
    """The organizations of an identity table or a master."""
    return providers.filter(F.col("entity_type") == ORGANIZATION)


def bridge_npi_taxonomy(registry: DataFrame, *carried: str) -> DataFrame:
    """One row per registry row and filled taxonomy slot, from one scan and without a shuffle."""
    slots = present_slots(registry.columns)
    return (
        registry.withColumn("marks", slot_primary_flags(slots))
        .select("*", F.posexplode(slot_codes(slots)).alias("index", "taxonomy_code"))
        .filter(is_non_empty("taxonomy_code"))
        .selectExpr(
            "npi",
            "taxonomy_code",
            "marks[index] AS is_primary",
            "index + 1 AS slot",
            *carried
        )
    )


def dim_ccn(facilities: DataFrame) -> DataFrame:
    """The facility table: one row per certification number (CCN), the first by name."""
    rows = facilities.select(
        F.col("prvdr_num").alias("ccn"),
        blank_to_null("fac_name").alias("name"),
        blank_to_null("st_adr").alias("addr"),
        blank_to_null("city_name").alias("city"),
        blank_to_null("state_cd").alias("state"),
        blank_to_null("zip_cd").alias("zip"),
        zip5("zip_cd").alias("zip5"),
        blank_to_null("prvdr_ctgry_cd").alias("category"),
    )
    return deduplicate_by_key(rows, ["ccn"])


def select_reassignment_ids(reassignments: DataFrame) -> DataFrame:
    """The two enrollment ids of each reassignment, null where blank."""
    return reassignments.select(
        blank_to_null("reasgn_bnft_enrlmt_id").alias("reasgn_enrollment_id"),
        blank_to_null("rcv_bnft_enrlmt_id").alias("rcv_enrollment_id"),
    )


def rel_reassignment(enrollments: DataFrame, reassignments: DataFrame) -> DataFrame:
    """Who may bill under whom: reassignments with the NPI and name behind each enrollment id.

    An id that no enrollment bears leaves its side null, so no link is lost.
    """
    individuals = enrollments.select(
        F.col("enrlmt_id").alias("reasgn_enrollment_id"),
        blank_to_null("npi").alias("ind_npi"),
        person_name("first_name", "last_name").alias("ind_name"),
    )
    billers = enrollments.select(
        F.col("enrlmt_id").alias("rcv_enrollment_id"),
        blank_to_null("npi").alias("bill_npi"),
        blank_to_null("org_name").alias("bill_org_name"),
    )
    resolved = resolve_edges(
        select_reassignment_ids(reassignments),
        {"reasgn_enrollment_id": individuals, "rcv_enrollment_id": billers},
    )
    return resolved.fillna({"ind_name": ""}).select(*REASSIGNMENT_COLUMNS)


def billing_links(enrollments: DataFrame, reassignments: DataFrame) -> DataFrame:
    """The `resolved_pairs` of `rel_reassignment`, without carrying names through the joins."""
    npis = enrollments.filter(is_non_empty("npi")).select("enrlmt_id", "npi")
    lookups = {
        "reasgn_enrollment_id": npis.toDF("reasgn_enrollment_id", "ind_npi"),
        "rcv_enrollment_id": npis.toDF("rcv_enrollment_id", "bill_npi"),
    }
    return get_resolved_pairs(
        resolve_edges(select_reassignment_ids(reassignments), lookups)
    )


def get_resolved_pairs(resolved: DataFrame) -> DataFrame:
    """The distinct (`ind_npi`, `bill_npi`) of the reassignments that have both."""
    both_ends = "ind_npi IS NOT NULL AND bill_npi IS NOT NULL"
    return resolved.filter(both_ends).select("ind_npi", "bill_npi").distinct()
