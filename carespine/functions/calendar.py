"""Calendar arithmetic in UTC that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Day 0 of the epoch was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def utc_day(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC day as days since the epoch."""
    return _micros_to_days(F.unix_micros(timestamp))


def utc_day_ceil(timestamp: Column | str) -> Column:
    """Return the first UTC day that starts at or after a timestamp, as days since the epoch."""
    return _micros_to_days(F.unix_micros(timestamp) + (MICROS_PER_DAY - 1))


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    day = utc_day(timestamp)
    return F.date_from_unix_date(day - F.pmod(day + _EPOCH_WEEKDAY, 7))


def _micros_to_days(micros: Column) -> Column:
    midnight = micros - F.pmod(micros, MICROS_PER_DAY)
    return F.call_function("div", midnight, F.lit(MICROS_PER_DAY)).cast("int")
