"""The registry's repeated taxonomy slots: numbered pairs of a code and a primary switch."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_SLOTS = tuple(range(1, 16))


def code_column(slot: int) -> str:
    """Return the name of a slot's taxonomy code column."""
    return f"taxonomy_code_{slot}"


def switch_column(slot: int) -> str:
    """Return the name of a slot's switch column, which is 'Y' for the primary code."""
    return f"taxonomy_switch_{slot}"


def present_slots(columns: Iterable[str]) -> list[int]:
    """Return the slots whose code column is in `columns`, in ascending order."""
    column_names = set(columns)
    return [slot for slot in ALL_SLOTS if code_column(slot) in column_names]


def primary_code(slots: Sequence[int]) -> Column:
    """Return the first code whose switch is exactly 'Y', else the first slot's code (nullable)."""
    if not slots:
        return F.lit(None).cast("string")
    when_clauses = " ".join(
        f"WHEN {switch_column(slot)} = 'Y' AND {code_column(slot)} <> '' THEN {code_column(slot)}"
        for slot in slots
    )
    fallback = code_column(slots[0])
    return F.expr(f"CASE {when_clauses} WHEN {fallback} <> '' THEN {fallback} END")


def slot_codes(slots: Sequence[int]) -> Column:
    """Return an array of all 15 slot codes, with null for slots not in `slots`."""
    codes = (
        code_column(slot) if slot in slots else "string(NULL)" for slot in ALL_SLOTS
    )
    return F.expr(f"array({', '.join(codes)})")


def slot_primary_flags(slots: Sequence[int]) -> Column:
    """Return an array, parallel to `slot_codes`, that is true where the switch is exactly 'Y'."""
    flags = (
        f"{switch_column(slot)} <=> 'Y'" if slot in slots else "false"
        for slot in ALL_SLOTS
    )
    return F.expr(f"array({', '.join(flags)})")
