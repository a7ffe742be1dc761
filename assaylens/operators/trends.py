"""Periodic reviews: monthly, quarterly and annual product metrics, and specification history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylens.functions.clock import day_of, month_of, quarter_of
from assaylens.functions.numeric import snap_to_zero
from assaylens.functions.status import flag_counts, flag_rate_pct
from assaylens.scale.lookup import compute_task_count
from assaylens.scale.ranking import exact_quantiles, value_counts
from assaylens.scale.workspace import materialize
from assaylens.schema import RESULT, SPEC_LOWER, SPEC_UPPER

_COUNT_COLUMNS = ("result_count", "oos_count", "oot_count")
_SUMMARY_QUANTILES = {
    "min_assay_pct": 0.0,
    "q1_assay_pct": 0.25,
    "median_assay_pct": 0.5,
    "q3_assay_pct": 0.75,
    "max_assay_pct": 1.0,
}


def compute_monthly_trend(analysed: DataFrame) -> DataFrame:
    """Compute monthly counts, mean and flag rate per product, filling gaps between its first and last month."""
    monthly_stats = analysed.groupBy("product", month_of().alias("busy_month")).agg(
        *flag_counts(), F.avg(RESULT).alias("mean")
    )
    active_month = F.col("busy_month")
    product_window = Window.partitionBy("product").orderBy("busy_month")
    is_consecutive = F.lag(active_month).over(product_window) == F.add_months(
        active_month, -1
    )
    month_ranges = monthly_stats.withColumns(
        {
            "quiet_until": F.coalesce(
                F.add_months(F.lead(active_month).over(product_window), -1),
                active_month,
            ),
            "change": F.when(
                is_consecutive, F.col("mean") - F.lag("mean").over(product_window)
            ),
        }
    )
    has_results = F.col("month") == active_month
    month_sequence = F.sequence(
        active_month, F.col("quiet_until"), F.expr("INTERVAL 1 MONTH")
    )
    return month_ranges.withColumn("month", F.explode(month_sequence)).select(
        "product",
        "month",
        *[
            F.when(has_results, F.col(name)).otherwise(0).alias(name)
            for name in _COUNT_COLUMNS
        ],
        F.when(has_results, F.col("mean")).alias("mean_assay_pct"),
        F.when(has_results, flag_rate_pct()).alias("flag_rate_pct"),
        F.when(has_results, snap_to_zero(F.col("change"))).alias("mean_change"),
    )


def build_annual_review(analysed: DataFrame) -> DataFrame:
    """Compute result, flag, batch and failed-batch counts and the exact five-number summary per product and year."""
    keys = ["product", "year"]
    with_year = analysed.withColumn("year", F.year(day_of()))
    batch_counts = with_year.groupBy(*keys, "batch_id").agg(*flag_counts())
    totals = batch_counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        F.count("batch_id").alias("batch_count"),
        F.count(F.when(F.col("oos_count") > 0, F.col("batch_id"))).alias(
            "failed_batch_count"
        ),
    )
    quantiles = exact_quantiles(
        value_counts(with_year, keys, RESULT), keys, _SUMMARY_QUANTILES
    )
    return totals.join(quantiles.drop("value_count"), keys)


def build_flag_cube(analysed: DataFrame) -> DataFrame:
    """Build a cube of counts, distinct batches and flag rate over product, instrument and quarter.

    ``rolled_up`` is a bitmask of the dimensions a row aggregates over: 4 for product, 2 for instrument and 1 for
    quarter. It distinguishes a subtotal from a null instrument.
    """
    dimensions = {"product": 4, "instrument_id": 2, "quarter": 1}
    # The cube expands its input eightfold, so pre-aggregate the replicates.
    with_quarter = analysed.withColumn("quarter", quarter_of())
    batch_counts = materialize(
        with_quarter.groupBy(*dimensions, "batch_id").agg(*flag_counts())
    )
    grouping_ids = list(range(2 ** len(dimensions)))
    expanded = batch_counts.withColumn(
        "rolled_up", F.explode(F.lit(grouping_ids))
    ).withColumns(
        {
            name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
            for name, bit in dimensions.items()
        }
    )
    # The distinct batch count holds a task's expanded rows in memory, so size the partitions by the expanded row
    # count. Range partitioning keeps a small group in one partition while splitting a large one across several.
    keys = ["rolled_up", *dimensions]
    partitioned = expanded.repartitionByRange(
        compute_task_count(expanded, len(grouping_ids) * batch_counts.count()),
        *keys,
        "batch_id",
    )
    totals = partitioned.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        F.count_distinct("batch_id").alias("batch_count"),
    )
    return totals.select(
        *keys, *_COUNT_COLUMNS, "batch_count", flag_rate_pct().alias("flag_rate_pct")
    )


def find_spec_periods(results: DataFrame) -> DataFrame:
    """Find the periods in which a product's dominant specification was unchanged, numbered from 1.

    A day's dominant specification is the most frequent one among its results; ties go to the lowest limits.
    """
    spec_counts = (
        results.dropna(subset="product")
        .groupBy("product", day_of().alias("day"), SPEC_LOWER, SPEC_UPPER)
        .agg(F.count("*").alias("uses"))
    )
    spec = F.struct(SPEC_LOWER, SPEC_UPPER)
    daily_specs = spec_counts.groupBy("product", "day").agg(
        F.min_by(spec, F.struct(-F.col("uses"), spec)).alias("spec"),
        F.sum("uses").alias("results"),
        F.max("uses").alias("prevailing"),
    )
    # There is one row per product and calendar day, so the window partitions stay small for any product.
    product_window = Window.partitionBy("product").orderBy("day")
    with_start_flag = daily_specs.withColumn(
        "starts_period", ~F.col("spec").eqNullSafe(F.lag("spec").over(product_window))
    )
    return (
        with_start_flag.withColumn(
            "period_no", F.count_if("starts_period").over(product_window).cast("int")
        )
        .groupBy(
            "product",
            "period_no",
            *[F.col("spec")[name].alias(name) for name in (SPEC_LOWER, SPEC_UPPER)],
        )
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("results").alias("result_count"),
            F.sum(F.col("results") - F.col("prevailing")).alias("other_spec_count"),
        )
    )
