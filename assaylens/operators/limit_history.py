"""Historical control limits: point-in-time, on a rolling baseline, and versioned by load month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylens.functions.clock import day_of, month_of
from assaylens.functions.moments import (
    control_limits,
    partial_moments,
    pooled_moments,
    sd_from_sums,
)
from assaylens.functions.numeric import FLOAT_TOLERANCE
from assaylens.functions.status import in_spec, out_of_spec, out_of_trend, worst_status
from assaylens.operators.analysis import has_baseline
from assaylens.scale.lookup import Lookup
from assaylens.scale.series import Series
from assaylens.schema import CONTROL_LOWER, CONTROL_UPPER, LIMIT_COLUMNS, RESULT

ROLLING_BASELINE_DAYS = 90


def _compute_period_moments(results: DataFrame, period: Column) -> DataFrame:
    """Compute mergeable moments of the in-spec results for each non-null product and period with any result."""
    return (
        results.dropna(subset="product")
        .groupBy("product", period)
        .agg(*partial_moments(F.when(in_spec(), F.col(RESULT))))
    )


def label_point_in_time(results: DataFrame) -> DataFrame:
    """Label each result with a non-null product using limits from the in-spec results tested strictly earlier."""
    moments = Series.of(
        _compute_period_moments(results, F.col("test_date")), ["product"], ["test_date"]
    )
    # Centre the values on the earliest mean. Later tests cannot change it, and a baseline of identical
    # values then has an SD of exactly zero.
    pivots = (
        moments.rows.where(F.col("part_n") > 0)
        .groupBy("product")
        .agg(F.min_by("part_mean", "test_date").alias("pivot"))
    )
    size = F.col("part_n")
    offset = F.col("part_mean") - F.col("pivot")
    prior_totals = moments.joined(Lookup.of(pivots, ["product"])).running_totals(
        {
            "baseline_n": size,
            "total": size * offset,
            "squares": F.col("part_squares") + size * offset * offset,
        },
        include_current=False,
    )
    baseline_n = F.col("baseline_n")
    deviation_sum = F.col("total")
    limits = (
        prior_totals.rows.withColumn(
            "reference_mean", F.col("pivot") + F.try_divide(deviation_sum, baseline_n)
        )
        .withColumn(
            "reference_sd", sd_from_sums(baseline_n, deviation_sum, F.col("squares"))
        )
        .withColumns(control_limits())
        .select("product", "test_date", "baseline_n", CONTROL_LOWER, CONTROL_UPPER)
    )
    with_limits = Lookup.of(limits, ["product", "test_date"]).attach(
        results.dropna(subset="product"), "left"
    )
    return with_limits.select(
        "sample_id",
        "product",
        "test_date",
        RESULT,
        F.zeroifnull(baseline_n).alias("baseline_n"),
        CONTROL_LOWER,
        CONTROL_UPPER,
        worst_status(out_of_spec(), out_of_trend(FLOAT_TOLERANCE)).alias("qc_status"),
    )


def compute_rolling_limits(
    results: DataFrame, baseline_days: int = ROLLING_BASELINE_DAYS
) -> DataFrame:
    """Compute limits per product and test day from the preceding ``baseline_days``, and count out-of-trend results."""
    join_keys = ["product", "test_day"]
    with_test_day = results.withColumn("test_day", day_of())
    # There is one row per product and calendar day, so the window partitions stay small for any product.
    product_window = Window.partitionBy("product")
    baseline_window = product_window.orderBy(F.unix_date("test_day")).rangeBetween(
        -baseline_days, -1
    )
    limits = (
        _compute_period_moments(with_test_day, F.col("test_day"))
        .withColumn("pivot", F.median("part_mean").over(product_window))
        .withColumns(pooled_moments(baseline_window, F.col("pivot")))
        .withColumns(control_limits())
        .select(*join_keys, *LIMIT_COLUMNS)
    )
    return (
        Lookup.of(limits, join_keys)
        .attach(with_test_day)
        .groupBy(*join_keys, *LIMIT_COLUMNS)
        .agg(
            F.count("*").alias("result_count"),
            F.count_if(out_of_trend(FLOAT_TOLERANCE)).alias("oot_count"),
        )
    )


def load_month() -> Column:
    """Return a result's load month: the month of ``received_at``, falling back to ``test_date``."""
    return F.coalesce(month_of("received_at"), month_of("test_date"))


def monthly_moments(results: DataFrame) -> DataFrame:
    """Compute the moments that :func:`limit_versions` needs. ``results`` must have a ``load_month`` column."""
    return _compute_period_moments(results, F.col("load_month"))


def limit_versions(moments: DataFrame) -> DataFrame:
    """Compute each product's limits as of each of its load months, from any :func:`monthly_moments` outputs."""
    # A month has one row per delivery, so use a range frame to include all of the current month's rows.
    cumulative_window = Window.partitionBy("product").orderBy("load_month")
    month_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        moments.withColumn(
            "pivot", F.first("part_mean", ignorenulls=True).over(cumulative_window)
        )
        .withColumns(
            {
                **pooled_moments(cumulative_window, F.col("pivot")),
                "added_n": F.sum("part_n").over(month_window),
            }
        )
        .where(has_baseline())
        .withColumns(control_limits())
        .select("product", "load_month", "added_n", *LIMIT_COLUMNS)
        .distinct()
    )
