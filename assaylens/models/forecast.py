"""Forecast the mean of a product's next batch test."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylens.functions.clock import day_of, timestamp_literal
from assaylens.functions.numeric import finite_or_null
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize
from assaylens.schema import BATCH_TEST_KEY

# Lookback windows in days, longest first.
HORIZONS = (120, 30, 7)
# Weight of the prior (the estimate from the longer lookback), as a number of batch tests.
PRIOR_TESTS = 10
# Fall back to the label claim when a product's history gives no finite estimate.
LABEL_CLAIM_PCT = 100.0


def forecast_batch_means(means: DataFrame, start: str) -> DataFrame:
    """Forecast every batch test on or after the day ``start``, for products with a test before that day.

    The forecast starts from the product's long-run mean and blends in the mean of each shorter lookback
    window, weighted by its number of batch tests. Frequently tested products therefore track a shift within
    days, while rarely tested ones stay near their long-run mean. Each forecast uses only earlier days.
    """
    batch_tests = materialize(means.withColumn("day", day_of()))
    mean = finite_or_null(F.col("mean_assay_pct"))
    daily_totals = batch_tests.groupBy("product", "day").agg(
        F.count(mean).alias("tests"), F.sum(mean).alias("total")
    )

    # One row per product and calendar day, so window partitions stay small for any product.
    window = Window.partitionBy("product").orderBy(F.unix_date("day"))
    history_frame = window.rangeBetween(Window.unboundedPreceding, -1)
    level = F.try_divide(
        F.sum("total").over(history_frame), F.sum("tests").over(history_frame)
    )
    for lookback in HORIZONS:
        lookback_frame = window.rangeBetween(-lookback, -1)
        total, count = (
            F.zeroifnull(F.sum(name).over(lookback_frame))
            for name in ("total", "tests")
        )
        level = (total + PRIOR_TESTS * level) / (count + PRIOR_TESTS)
    level = F.coalesce(finite_or_null(level), F.lit(LABEL_CLAIM_PCT))

    start_date = timestamp_literal(start).cast("date")
    forecasts = (
        daily_totals.select(
            "product",
            "day",
            level.alias("forecast_pct"),
            F.min("day").over(history_frame).alias("known_since"),
        )
        .where((F.col("day") >= start_date) & (F.col("known_since") < start_date))
        .drop("known_since")
    )
    return (
        Lookup.of(forecasts, ["product", "day"])
        .attach(batch_tests, salt_by=BATCH_TEST_KEY)
        .drop("day")
    )
