"""Field cleaning and classification. Identifiers remain strings to preserve leading zeros."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The registry's entity type codes and their published labels.
INDIVIDUAL = "1"
ORGANIZATION = "2"
ENTITY_LABELS = {
    INDIVIDUAL: "Individual (Type 1)",
    ORGANIZATION: "Organization (Type 2)",
}
UNKNOWN_ENTITY = "Unknown"

# The registry's placeholders for confidential tax ids, and the resulting statuses.
TIN_PLACEHOLDERS = ("", "<UNAVAIL>", "UNAVAIL", "NA", "N/A")
TIN_SUPPRESSED = "suppressed_unavail"
TIN_PRESENT = "present_unexpected"

NPI_DIGITS = 10


def blank_to_null(column: str) -> Column:
    """Replace empty strings with null, preserving the column name."""
    return F.expr(f"IF(`{column}` = '', NULL, `{column}`)").alias(column)


def is_non_empty(column: str) -> Column:
    """Check whether the column is neither null nor empty. Never returns null."""
    return F.expr(f"`{column}` IS NOT NULL AND `{column}` <> ''")


def is_digits(text: Column, length: int) -> Column:
    """Check whether the text is exactly `length` ASCII digits. Never returns null."""
    return text.isNotNull() & text.rlike(rf"\A[0-9]{{{length}}}\z")


def is_individual() -> Column:
    """Check whether `entity_type` denotes an individual. Never returns null."""
    return F.col("entity_type").eqNullSafe(INDIVIDUAL)


def is_organization() -> Column:
    """Check whether `entity_type` denotes an organization. Never returns null."""
    return F.col("entity_type").eqNullSafe(ORGANIZATION)


def is_active() -> Column:
    """Check whether `entity_type` is a known type. Deactivated NPIs have no entity type."""
    return is_individual() | is_organization()


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def code_label(code: Column, labels: Mapping[str, str], default: str) -> Column:
    """Map a code to its label by exact match, falling back to `default`."""
    label = F.lit(default)
    for value, text in labels.items():
        label = F.when(code == value, text).otherwise(label)
    return label


def person_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Return the trimmed 'First Last' name, or '' if both parts are missing."""
    return F.trim(F.concat_ws(" ", first_name, last_name))


def zip5(postal_code: Column | str) -> Column:
    """Trim a ZIP, remove hyphens and return the first five characters, or '' if missing."""
    return F.substring(F.replace(F.trim(null_to_empty(postal_code)), F.lit("-")), 1, 5)


def tin_status(ein: Column | str) -> Column:
    """Classify a tax id as suppressed (expected in public data) or unexpectedly present."""
    is_suppressed = F.upper(F.trim(null_to_empty(ein))).isin(*TIN_PLACEHOLDERS)
    return F.when(is_suppressed, TIN_SUPPRESSED).otherwise(TIN_PRESENT)


def address_key(street: Column | str) -> Column:
    """Uppercase a street line and collapse punctuation to single spaces; return '' if missing."""
    return F.trim(F.regexp_replace(F.upper(null_to_empty(street)), "[^A-Z0-9]+", " "))


def place_key(place: Column | str) -> Column:
    """Trim and uppercase a city or state; return null if the result is empty."""
    return F.nullif(F.upper(F.trim(place)), F.lit(""))
