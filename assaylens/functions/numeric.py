"""Rounding and comparison helpers that are independent of Spark's floating-point summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences up to this size are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9
TOLERANCE_PLACES = 9


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``FLOAT_TOLERANCE`` of zero with zero, preserving nulls."""
    return F.when(F.abs(value) <= FLOAT_TOLERANCE, 0.0).otherwise(value)


def round_for_report(value: Column, places: int = 3) -> Column:
    """Round half away from zero, first removing floating-point error that could affect ties."""
    return F.round(F.round(value, TOLERANCE_PLACES), places)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return a ratio of counts as a percentage, rounded half up to two decimals using exact integer arithmetic."""
    return integer_divide(20_000 * numerator + denominator, 2 * denominator) / 100.0


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(F.abs(value) < float("inf"), value)
