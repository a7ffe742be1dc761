"""Precompute small, mergeable aggregates so that later queries avoid rescanning the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.operators.limit_history import (
    limit_versions,
    load_month,
    monthly_moments,
)
from assaylens.operators.sketches import batch_sketches, estimate_batch_counts
from assaylens.plans.shared_sql import IN_SPEC, THREE_SIGMA
from assaylens.scale.workspace import resolve_output_folder
from assaylens.schema import RESULT, SPEC_LOWER, SPEC_UPPER
from assaylens.sources.loads import LoadLog, filter_new_rows
from assaylens.sources.tables import read_results, read_table, replace_table


def load_months(results_df: DataFrame, folder: str) -> DataFrame:
    """Incrementally load results for any full or partial months and return the stored ``limit_versions``.

    Each load appends its own moments to ``monthly_moments``, so earlier results are not reprocessed. Incoming samples
    are deduplicated against ``loaded_samples`` for the same month range only, so a redelivered sample is counted once.
    """
    spark = results_df.sparkSession
    samples_log = LoadLog(spark, f"{folder}/loaded_samples")
    moments_log = LoadLog(spark, f"{folder}/monthly_moments")
    incoming_df = results_df.select(
        "sample_id",
        "product",
        load_month().alias("load_month"),
        RESULT,
        SPEC_LOWER,
        SPEC_UPPER,
    )
    # A load is committed once its moments are written. Samples left by an interrupted load are overwritten.
    load_id = len(moments_log.loads())
    if load_id:
        min_month, max_month = incoming_df.agg(
            F.min("load_month"), F.max("load_month")
        ).first()
        existing_df = samples_log.read(range(load_id)).where(
            F.col("load_month").between(min_month, max_month)
        )
        incoming_df = filter_new_rows(incoming_df, existing_df, ["sample_id"])
    moments_log.append(
        monthly_moments(samples_log.append(incoming_df, load_id)), load_id
    )
    return replace_table(limit_versions(moments_log.read()), f"{folder}/limit_versions")


def incremental_control_limits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a snapshot of each product's cumulative control limits as of each load month."""
    return load_months(
        read_results(spark, data_dir),
        resolve_output_folder(spark, output_dir, "limit-versions"),
    )


INCREMENTAL_CONTROL_LIMITS_SQL = f"""
WITH loads AS (
    SELECT product, date_trunc('month', coalesce(received_at, test_date))::DATE AS load_month,
        if({IN_SPEC}, assay_result_pct, NULL) AS x
    FROM assay_results WHERE product IS NOT NULL)
SELECT product, load_month, count(x) OVER this_month AS added_n, avg(x) OVER so_far AS reference_mean,
    stddev_samp(x) OVER so_far AS reference_sd, count(x) OVER so_far AS reference_n, {THREE_SIGMA}
FROM loads
WINDOW so_far AS (PARTITION BY product ORDER BY load_month), this_month AS (PARTITION BY product, load_month)
QUALIFY reference_n > 1 AND row_number() OVER this_month = 1"""


def approx_distinct_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch of each product's batch ids and estimate the distinct batch count for each saved filter."""
    path = (
        f"{resolve_output_folder(spark, output_dir, 'batch-sketches')}/batch_sketches"
    )
    sketches_df = replace_table(batch_sketches(read_results(spark, data_dir)), path)
    return estimate_batch_counts(
        sketches_df, read_table(spark, data_dir, "review_selections")
    )
