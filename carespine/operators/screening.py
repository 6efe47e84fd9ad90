"""Pre-filter rows by key with a Bloom filter, so that most non-matching rows are never shuffled.

The key filter is a blocked Bloom filter stored as a table. Its size is bounded, so it can be
broadcast regardless of the number of keys. More keys only mean more false positives for the exact
check that follows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespine.operators import joins
from carespine.operators.dedup import deduplicate_by_key
from carespine.runtime.scratch import materialize

# Number of 64-bit cells. With eight million keys, the false positive rate is a few percent.
CELLS = 1_000_000
BITS_PER_KEY = 4


def build_key_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter on the composite key formed by all columns. Nulls compare as equal."""
    cell_index, bitmask = _place(keys.columns)
    return keys.groupBy(cell_index.alias("_cell")).agg(F.bit_or(bitmask).alias("_bits"))


def split_by_key_filter(
    rows: DataFrame, on: Sequence[str], key_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and non-matches. Key types must match the filter's."""
    cell_index, bitmask = _place(on)
    might_contain = (cell_index == F.col("_cell")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    key_filter = F.broadcast(key_filter)
    return rows.join(key_filter, might_contain, "left_semi"), rows.join(
        key_filter, might_contain, "left_anti"
    )


def deduplicate_stored_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `deduplicate_by_key`, but shuffle only the key columns for most rows.

    Intended for input that is cheap to re-read.
    """
    duplicate_keys = (
        rows.groupBy(*keys).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    key_filter = materialize(build_key_filter(duplicate_keys.select(*keys)), "screen")
    candidates, unique_rows = split_by_key_filter(rows, keys, key_filter)
    return unique_rows.union(deduplicate_by_key(candidates, keys))


class KeySet:
    """A materialized column of distinct keys, used to filter wide materialized tables."""

    def __init__(self, keys: DataFrame):
        self._keys, self._screen = keys, None
        if keys.count() > joins.MAX_BROADCAST_ROWS:
            self._screen = materialize(build_key_filter(keys), "screen")

    def inside(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` value is in the key set."""
        if self._screen is None:
            return self._broadcast_join(rows, column, "left_semi")
        candidates, _ = split_by_key_filter(rows, [column], self._screen)
        return self._shuffled_join(candidates, column, "left_semi")

    def outside(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` value is null or not in the key set."""
        if self._screen is None:
            return self._broadcast_join(rows, column, "left_anti")
        candidates, unmatched = split_by_key_filter(rows, [column], self._screen)
        return unmatched.union(self._shuffled_join(candidates, column, "left_anti"))

    def _broadcast_join(self, rows: DataFrame, column: str, how: str) -> DataFrame:
        return rows.join(
            F.broadcast(self._keys.toDF("_key")), F.col(column) == F.col("_key"), how
        )

    def _shuffled_join(self, rows: DataFrame, column: str, how: str) -> DataFrame:
        return joins.salted_join(
            rows, self._keys.toDF(column).hint("merge"), [column], how
        )


def _place(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's cell index and bitmask. Each bit position uses six bits of the hash."""
    key_hash = F.xxhash64(*columns)
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    ]
    masks = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
    return F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), CELLS), reduce(
        Column.bitwiseOR, masks
    )
