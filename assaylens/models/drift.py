"""Model drift in each product's level over time with linear trends and change point detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylens.functions.clock import MICROS_PER_DAY, day_of, to_micros
from assaylens.functions.moments import stable_mean
from assaylens.functions.numeric import FLOAT_TOLERANCE, snap_to_zero
from assaylens.operators.analysis import baseline_results
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize
from assaylens.schema import RESULT

DAYS_PER_YEAR = 365
PROJECTION_DAYS = 90
MINIMUM_SEGMENT_LENGTH = 10
# A split's gain must exceed SPLIT_PENALTY * noise variance * log(series length).
SPLIT_PENALTY = 3
# Gains within this relative tolerance of the best differ only by rounding error and count as ties.
_TIE_TOLERANCE = 1e-10


def linear_drift(
    results_df: DataFrame, projection_days: float = PROJECTION_DAYS
) -> DataFrame:
    """Fit a least-squares trend to each product's in-spec results and project it ``projection_days`` ahead."""
    baseline_df = baseline_results(results_df).withColumn("instant", to_micros())
    time_ranges_df = baseline_df.groupBy("product").agg(
        F.min("instant").alias("first"), F.max("instant").alias("last")
    )
    with_ranges_df = Lookup.of(
        time_ranges_df.where(F.col("first") < F.col("last")), ["product"]
    ).attach(baseline_df)

    # Measure days from the latest test to preserve precision and place the intercept at that test.
    value = F.col(RESULT)
    days = (F.col("instant") - F.col("last")) / MICROS_PER_DAY
    has_variation = F.min(value) < F.max(value)
    slope = F.when(has_variation, F.regr_slope(value, days)).otherwise(0.0)
    intercept = stable_mean(value) - slope * F.avg(days)
    return with_ranges_df.groupBy("product").agg(
        F.count("*").alias("result_count"),
        snap_to_zero(slope * DAYS_PER_YEAR).alias("slope_per_year"),
        snap_to_zero(F.when(has_variation, F.regr_r2(value, days))).alias("r_squared"),
        snap_to_zero(intercept).alias("fitted_last_pct"),
        snap_to_zero(intercept + slope * projection_days).alias("projected_pct"),
    )


def level_segments(
    results_df: DataFrame, min_segment_length: int = MINIMUM_SEGMENT_LENGTH
) -> DataFrame:
    """Split each product's series of daily in-spec means at its change points, using binary segmentation.

    Each iteration applies the best split in every segment of every product at once. Window partitions hold one
    row per calendar day, so they stay small regardless of how many results a product has.
    """
    mean = F.col("mean")
    daily_means_df = (
        baseline_results(results_df)
        .groupBy("product", day_of().alias("day"))
        .agg(F.avg(RESULT).alias("mean"))
    )
    product_window = Window.partitionBy("product")
    noise_variance = F.avg(F.pow("step", 2)).over(product_window) / 2
    points_df = daily_means_df.withColumn(
        "step", mean - F.lag(mean).over(product_window.orderBy("day"))
    ).select(
        "product",
        "day",
        mean,
        (
            SPLIT_PENALTY * noise_variance * F.log(F.count("*").over(product_window))
            + FLOAT_TOLERANCE
        ).alias("needed_gain"),
        F.min("day").over(product_window).alias("first_day"),
    )
    while True:
        points_df = materialize(_apply_best_splits(points_df, min_segment_length))
        if points_df.where("moved").isEmpty():
            break

    segments_df = points_df.groupBy("product", "first_day").agg(
        F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("day_count"),
        F.avg(mean).alias("level_pct"),
    )
    segment_no = F.row_number().over(product_window.orderBy("first_day"))
    return segments_df.select(
        "product",
        segment_no.alias("segment_no"),
        "first_day",
        "last_day",
        "day_count",
        "level_pct",
    )


def _apply_best_splits(points_df: DataFrame, min_segment_length: int) -> DataFrame:
    """Apply each segment's best split if it exceeds ``needed_gain``, flagging the new segment's rows as ``moved``."""
    segment_window = Window.partitionBy("product", "first_day")
    preceding_window = segment_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    left_size = F.col("left")
    size = F.col("size")
    gain = F.col("gain")
    # Reduction in the sum of squared errors if a new segment starts on this day.
    sse_reduction = F.pow("left_excess", 2) * size / (left_size * (size - left_size))
    is_best_split = (gain >= F.col("best_gain") * (1 - _TIE_TOLERANCE)) & (
        gain > F.col("needed_gain")
    )
    in_new_segment = F.coalesce(F.col("day") >= F.col("cut_day"), F.lit(False))
    return (
        points_df.withColumns(
            {
                "excess": F.col("mean") - F.avg("mean").over(segment_window),
                "size": F.count("*").over(segment_window),
            }
        )
        .withColumns(
            {
                "left": F.count("*").over(preceding_window),
                "left_excess": F.sum("excess").over(preceding_window),
            }
        )
        .withColumn(
            "gain",
            F.when(
                F.least(left_size, size - left_size) >= min_segment_length,
                sse_reduction,
            ),
        )
        .withColumn("best_gain", F.max(gain).over(segment_window))
        .withColumn(
            "cut_day", F.min(F.when(is_best_split, F.col("day"))).over(segment_window)
        )
        .select(
            "product",
            "day",
            "mean",
            "needed_gain",
            F.when(in_new_segment, F.col("cut_day"))
            .otherwise(F.col("first_day"))
            .alias("first_day"),
            in_new_segment.alias("moved"),
        )
    )
