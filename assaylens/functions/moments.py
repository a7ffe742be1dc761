"""Mergeable means and standard deviations that are exact for constant data.

Summing doubles introduces rounding error in the mean. With an SD of zero, that error alone would put
every result outside its control limits, so each estimator handles constant data as a special case.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from assaylens.schema import CONTROL_LOWER, CONTROL_UPPER

# Control limits lie this many standard deviations from the centre line.
SIGMA_MULTIPLE = 3


def stable_mean(value: Column) -> Column:
    """Compute the group mean, with no rounding error when all values are equal."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def stable_sd(value: Column) -> Column:
    """Compute the group's sample SD: exactly 0 for constant data and null for fewer than two values."""
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))


def squared_deviations(value: Column) -> Column:
    """Compute the sum of squared deviations from the group mean."""
    return F.var_pop(value) * F.count(value)


def sd_from_sums(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample SD from the sum and sum of squares, or null for fewer than two values.

    Sum deviations from a pivot close to the data to avoid catastrophic cancellation.
    """
    return F.when(
        count > 1,
        F.sqrt(
            F.greatest(sum_squares - total * total / count, F.lit(0.0)) / (count - 1)
        ),
    )


def control_limits() -> dict[str, Column]:
    """Compute the lower and upper control limits from ``reference_mean`` and ``reference_sd``."""
    mean = F.col("reference_mean")
    half_width = SIGMA_MULTIPLE * F.col("reference_sd")
    return {CONTROL_LOWER: mean - half_width, CONTROL_UPPER: mean + half_width}


def partial_moments(value: Column) -> list[Column]:
    """Return per-period partial aggregates that :func:`pooled_moments` can merge."""
    return [
        F.count(value).alias("part_n"),
        stable_mean(value).alias("part_mean"),
        squared_deviations(value).alias("part_squares"),
        F.min(value).alias("part_min"),
        F.max(value).alias("part_max"),
    ]


def pooled_moments(window: WindowSpec, pivot: Column) -> dict[str, Column]:
    """Merge the :func:`partial_moments` rows in a window frame into an overall mean, SD and count.

    ``pivot`` must be close to the data and constant within each window partition.
    """
    partial_count = F.col("part_n")
    offset = F.col("part_mean") - pivot
    count = F.zeroifnull(F.sum(partial_count).over(window))
    total = F.sum(partial_count * offset).over(window)
    sum_squares = F.sum(F.col("part_squares") + partial_count * offset * offset).over(
        window
    )
    min_value = F.min("part_min").over(window)
    is_constant = min_value == F.max("part_max").over(window)
    return {
        "reference_mean": F.when(count < 2, None)
        .when(is_constant, min_value)
        .otherwise(pivot + total / count),
        "reference_sd": F.when((count > 1) & is_constant, 0.0).otherwise(
            sd_from_sums(count, total, sum_squares)
        ),
        "reference_n": count,
    }


def weighted_moments(
    value: Column, weight: Column, pivot: Column
) -> tuple[Column, Column]:
    """Compute the group's mean and sample SD, counting each row as ``weight`` occurrences of ``value``.

    ``pivot`` must be close to the data and constant within each group.
    """
    offset = value - pivot
    count = F.sum(weight)
    total = F.sum(weight * offset)
    sum_squares = F.sum(weight * offset * offset)
    is_constant = F.min(value) == F.max(value)
    return (
        F.when(is_constant, F.min(value)).otherwise(F.min(pivot) + total / count),
        F.when((count > 1) & is_constant, 0.0).otherwise(
            sd_from_sums(count, total, sum_squares)
        ),
    )
