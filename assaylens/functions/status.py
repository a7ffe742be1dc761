"""Expressions that classify results as out of specification (OOS) or out of trend (OOT)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylens.schema import (
    CONTROL_LOWER,
    CONTROL_UPPER,
    OOS,
    OOT,
    PASS,
    RESULT,
    SPEC_LOWER,
    SPEC_UPPER,
)


def in_spec(value_col: str = RESULT) -> Column:
    """Check whether ``value_col`` is within the row's specification limits, inclusive."""
    return F.col(value_col).between(F.col(SPEC_LOWER), F.col(SPEC_UPPER))


def out_of_spec(value_col: str = RESULT) -> Column:
    """Check whether ``value_col`` is strictly outside the row's specification limits."""
    return ~in_spec(value_col)


def outside_limits(
    value_col: str, lower_col: str, upper_col: str, tolerance: float = 0.0
) -> Column:
    """Check whether ``value_col`` violates a limit by more than ``tolerance``. False if the limits are null."""
    is_outside = (F.col(value_col) < F.col(lower_col) - tolerance) | (
        F.col(value_col) > F.col(upper_col) + tolerance
    )
    return F.coalesce(is_outside, F.lit(False))


def out_of_trend(tolerance: float = 0.0) -> Column:
    """Check whether the result is within specification but outside the control limits."""
    return in_spec() & outside_limits(RESULT, CONTROL_LOWER, CONTROL_UPPER, tolerance)


def worst_status(any_oos: Column, any_oot: Column) -> Column:
    """Return the most severe status that applies: OOS, then OOT, then PASS."""
    return F.when(any_oos, OOS).when(any_oot, OOT).otherwise(PASS)


def is_flagged(status_col: str = "qc_status") -> Column:
    """Check whether the status differs from PASS."""
    return F.col(status_col) != PASS


def flag_counts() -> list[Column]:
    """Return the ``result_count``, ``oos_count`` and ``oot_count`` aggregates for labelled results."""
    return [
        F.count("*").alias("result_count"),
        F.count_if("is_oos").alias("oos_count"),
        F.count_if("is_oot").alias("oot_count"),
    ]


def flag_rate_pct() -> Column:
    """Compute the percentage of flagged results from the :func:`flag_counts` columns."""
    return F.try_divide(
        100.0 * (F.col("oos_count") + F.col("oot_count")), F.col("result_count")
    )
