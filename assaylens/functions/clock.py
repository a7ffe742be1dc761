"""``TIMESTAMP_NTZ`` arithmetic, independent of the session time zone and daylight saving time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylens.functions.numeric import integer_divide

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(timestamp_col: str = "test_date") -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to microseconds since the Unix epoch."""
    return integer_divide(F.col(timestamp_col) - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``TIMESTAMP_NTZ``; the inverse of :func:`to_micros`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the fractional hours from ``start_col`` to ``end_col``."""
    return (to_micros(end_col) - to_micros(start_col)) / MICROS_PER_HOUR


def day_of(timestamp_col: str = "test_date") -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(timestamp_col).cast("date")


def month_of(timestamp_col: str = "test_date") -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp_col), "month")


def quarter_of(timestamp_col: str = "test_date") -> Column:
    """Return the first day of a timestamp's calendar quarter."""
    return F.trunc(day_of(timestamp_col), "quarter")


def timestamp_literal(iso_text: str) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal from an ISO date or datetime string."""
    return F.lit(iso_text).cast("timestamp_ntz")
