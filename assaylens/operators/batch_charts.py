"""Control charts (individuals, EWMA, CUSUM), shifts and streaks over each product's consecutive batch tests."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylens.functions.moments import SIGMA_MULTIPLE
from assaylens.functions.numeric import FLOAT_TOLERANCE, snap_to_zero, integer_divide
from assaylens.functions.status import outside_limits, is_flagged
from assaylens.operators.ordering import batch_sequence
from assaylens.scale.lookup import Lookup
from assaylens.scale.ranking import top_n_per_group
from assaylens.scale.series import Series
from assaylens.schema import BATCH_TEST_KEY, OOS

# The control chart constant d2: the expected range of two normally distributed values, in SDs.
RANGE_OF_TWO = 1.128
EWMA_WEIGHT = 0.2
CUSUM_SLACK = 0.5
CUSUM_THRESHOLD = 5

_MEAN = "mean_assay_pct"
# EWMA segments are sized so that a value decays by this factor over one segment. The factor is far
# below double precision, while its inverse is still far from overflowing.
_DECAY_PER_SEGMENT = 1e-100


def _build_batch_series(means: DataFrame) -> Series:
    return Series.of(means, ["product"], batch_sequence())


def _with_moving_ranges(series: Series) -> DataFrame:
    with_previous = series.lagged({"previous": (_MEAN, 1)}).rows
    return with_previous.withColumn(
        "moving_range", F.abs(F.col(_MEAN) - F.col("previous"))
    ).drop("previous")


def _estimate_centre_and_sigma(series: Series) -> Lookup:
    """Estimate each product's centre line from its batch means and short-term sigma from the mean moving range."""
    estimates = (
        _with_moving_ranges(series)
        .groupBy("product")
        .agg(
            F.avg(_MEAN).alias("centre"),
            (F.avg("moving_range") / RANGE_OF_TWO).alias("sigma"),
        )
    )
    return Lookup.of(estimates.where(F.col("sigma").isNotNull()), ["product"])


def compute_individuals_chart(means: DataFrame) -> DataFrame:
    """Check batch means against moving-range control limits, for products with at least two batch tests."""
    series = _build_batch_series(means)
    centre = F.col("centre")
    half_width = SIGMA_MULTIPLE * F.col("sigma")
    chart_columns = {
        _MEAN: F.col(_MEAN),
        "moving_range": F.col("moving_range"),
        "centre": centre,
        "lower_limit": centre - half_width,
        "upper_limit": centre + half_width,
    }
    return (
        _estimate_centre_and_sigma(series)
        .attach(_with_moving_ranges(series), salt_by=BATCH_TEST_KEY)
        .select(
            *BATCH_TEST_KEY,
            *[snap_to_zero(value).alias(name) for name, value in chart_columns.items()],
        )
        .withColumn(
            "is_signal",
            outside_limits(_MEAN, "lower_limit", "upper_limit", FLOAT_TOLERANCE),
        )
    )


def compute_ewma_chart(means: DataFrame, weight: float = EWMA_WEIGHT) -> DataFrame:
    """Compute the exponentially weighted moving average of batch means, starting at the centre line, with limits.

    The recurrence is evaluated per segment as a running sum of rescaled deviations. Each segment is seeded
    with the previous segment's decayed total; older contributions have decayed below double precision.
    """
    if not 0 < weight < 1:
        raise ValueError(f"The EWMA weight must lie between 0 and 1, not {weight}")
    decay = 1 - weight
    segment_size = math.ceil(math.log(_DECAY_PER_SEGMENT, decay))
    position, step = F.col("position"), F.col("step")

    series = _build_batch_series(means)
    points = (
        series.numbered("position", start=1)
        .joined(_estimate_centre_and_sigma(series))
        .rows.withColumns(
            {
                "stretch": integer_divide(position - 1, segment_size),
                "step": (position - 1) % segment_size + 1,
            }
        )
        .withColumn(
            "term", weight * (F.col(_MEAN) - F.col("centre")) * F.pow(decay, -step)
        )
    )
    seeds = points.groupBy("product", (F.col("stretch") + 1).alias("stretch")).agg(
        F.lit(0).alias("step"), (F.sum("term") * decay**segment_size).alias("term")
    )
    running_window = (
        Window.partitionBy("product", "stretch")
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    half_width = (
        SIGMA_MULTIPLE
        * F.col("sigma")
        * F.sqrt(weight / (2 - weight) * (1 - F.pow(decay, 2 * position)))
    )
    return (
        points.unionByName(seeds, allowMissingColumns=True)
        .withColumn(
            "ewma",
            F.col("centre") + F.sum("term").over(running_window) * F.pow(decay, step),
        )
        .where(step > 0)
        .select(
            *BATCH_TEST_KEY,
            position,
            _MEAN,
            "ewma",
            (F.col("centre") - half_width).alias("lower_limit"),
            (F.col("centre") + half_width).alias("upper_limit"),
        )
        .withColumn(
            "is_signal",
            outside_limits("ewma", "lower_limit", "upper_limit", FLOAT_TOLERANCE),
        )
    )


def compute_cusum_chart(
    means: DataFrame, slack: float = CUSUM_SLACK, threshold: float = CUSUM_THRESHOLD
) -> DataFrame:
    """Compute a two-sided CUSUM of batch means, with no reset on a signal. ``slack`` and ``threshold`` are in sigmas.

    A sum floored at zero at every step equals the plain running sum minus its running minimum (at most
    zero), so no sequential evaluation is needed.
    """
    series = _build_batch_series(means)
    deviation = F.col(_MEAN) - F.col("centre")
    allowance = slack * F.col("sigma")
    increments = {"high": deviation - allowance, "low": -deviation - allowance}
    sums = (
        series.joined(_estimate_centre_and_sigma(series))
        .running_totals(increments)
        .running_minima(
            {f"{side}_trough": F.least(F.col(side), F.lit(0.0)) for side in increments}
        )
        .rows.withColumns(
            {
                f"cusum_{side}": snap_to_zero(F.col(side) - F.col(f"{side}_trough"))
                for side in increments
            }
        )
    )
    is_signal = (
        F.greatest("cusum_high", "cusum_low") - threshold * F.col("sigma")
        > FLOAT_TOLERANCE
    )
    return sums.select(
        *BATCH_TEST_KEY, _MEAN, "cusum_high", "cusum_low", is_signal.alias("is_signal")
    )


def find_largest_shifts(changes: DataFrame, count: int = 5) -> DataFrame:
    """Return each product's largest absolute changes between consecutive batch means; ties rank earliest first."""
    order_by = [F.abs("change_from_previous").desc(), *batch_sequence()]
    largest = top_n_per_group(
        changes.dropna(subset="previous_batch_id"),
        ["product"],
        order_by,
        count,
        "shift_rank",
    )
    return largest.select(
        "product",
        "shift_rank",
        "batch_id",
        "test_date",
        "previous_batch_id",
        "change_from_previous",
    )


def find_flagged_streaks(summary: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive flagged batch tests per product."""
    flagged = is_flagged("batch_status")
    # Gaps and islands: batch tests in the same streak share the same running count of passing tests.
    series = Series.of(
        summary.select(*BATCH_TEST_KEY, "batch_status"), ["product"], batch_sequence()
    )
    flagged_tests = series.running_totals(
        {"passes_before": (~flagged).cast("long")}
    ).rows.where(flagged)
    sort_key = F.struct("test_date", "batch_id")
    first, last = F.min(sort_key), F.max(sort_key)
    streaks = flagged_tests.groupBy("product", "passes_before").agg(
        first["batch_id"].alias("first_batch_id"),
        first["test_date"].alias("first_test_date"),
        last["batch_id"].alias("last_batch_id"),
        last["test_date"].alias("last_test_date"),
        F.count("*").alias("streak_length"),
        F.count_if(F.col("batch_status") == OOS).alias("oos_tests"),
    )
    return streaks.where(F.col("streak_length") > 1).drop("passes_before")
