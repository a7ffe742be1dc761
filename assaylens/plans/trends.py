"""Periodic product reviews: trends, totals, capability and specification history."""

from pyspark.sql import DataFrame, SparkSession

from assaylens.operators import capability, trends
from assaylens.operators.analysis import Analysis
from assaylens.plans.shared_sql import (
    ANALYSIS_CTES,
    FLAG_COUNTS,
    IN_BATCH_TEST,
    IN_SPEC,
    snap_to_zero_sql,
)
from assaylens.sources.tables import read_results


def monthly_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean and flag rate for each product, including months with no results."""
    return trends.compute_monthly_trend(
        Analysis.fit(read_results(spark, data_dir)).analysed
    )


MONTHLY_PRODUCT_TREND_SQL = f"""
WITH {ANALYSIS_CTES},
busy AS (
    SELECT product, date_trunc('month', test_date)::DATE AS month, {FLAG_COUNTS},
        avg(assay_result_pct) AS mean_assay_pct
    FROM analysed GROUP BY ALL),
calendar AS (
    SELECT product, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM busy GROUP BY product)
SELECT product, month, coalesce(result_count, 0) AS result_count, coalesce(oos_count, 0) AS oos_count,
    coalesce(oot_count, 0) AS oot_count, mean_assay_pct,
    100 * (busy.oos_count + busy.oot_count) / busy.result_count AS flag_rate_pct,
    {snap_to_zero_sql("mean_assay_pct - lag(mean_assay_pct) OVER in_turn")} AS mean_change
FROM calendar LEFT JOIN busy USING (product, month) WINDOW in_turn AS (PARTITION BY product ORDER BY month)"""


def annual_product_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each product by year: tested and failed batches, flag counts and exact result quantiles."""
    return trends.build_annual_review(
        Analysis.fit(read_results(spark, data_dir)).analysed
    )


ANNUAL_PRODUCT_REVIEW_SQL = f"""
WITH {ANALYSIS_CTES}
SELECT product, year(test_date)::INT AS year, {FLAG_COUNTS}, count(DISTINCT batch_id) AS batch_count,
    count(DISTINCT batch_id) FILTER (is_oos) AS failed_batch_count, min(assay_result_pct) AS min_assay_pct,
    quantile_cont(assay_result_pct, 0.25) AS q1_assay_pct, median(assay_result_pct) AS median_assay_pct,
    quantile_cont(assay_result_pct, 0.75) AS q3_assay_pct, max(assay_result_pct) AS max_assay_pct
FROM analysed GROUP BY ALL"""


def flag_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals for every combination of product, instrument and quarter."""
    return trends.build_flag_cube(Analysis.fit(read_results(spark, data_dir)).analysed)


FLAG_RATE_CUBE_SQL = f"""
WITH {ANALYSIS_CTES}
SELECT grouping(product, instrument_id, quarter)::INT AS rolled_up, product, instrument_id, quarter,
    {FLAG_COUNTS}, count(DISTINCT batch_id) AS batch_count,
    100 * (oos_count + oot_count) / result_count AS flag_rate_pct
FROM (SELECT *, date_trunc('quarter', test_date)::DATE AS quarter FROM analysed)
GROUP BY CUBE (product, instrument_id, quarter) HAVING result_count > 0"""


def process_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pp and Ppk indices for each product and each specification applied to it."""
    return capability.compute_capability_indices(read_results(spark, data_dir))


PROCESS_CAPABILITY_SQL = f"""
WITH specs AS (
    SELECT product, spec_lower_pct, spec_upper_pct, count(*) AS result_count,
        avg(assay_result_pct) AS mean_assay_pct, {snap_to_zero_sql("stddev_samp(assay_result_pct)")} AS sd_assay_pct,
        if(isfinite(spec_lower_pct), spec_lower_pct, NULL) AS low,
        if(isfinite(spec_upper_pct), spec_upper_pct, NULL) AS high
    FROM assay_results WHERE product IS NOT NULL
    GROUP BY product, spec_lower_pct, spec_upper_pct HAVING count(*) > 1)
SELECT * EXCLUDE (low, high), (high - low) / nullif(6 * sd_assay_pct, 0) AS pp,
    {snap_to_zero_sql("least(high - mean_assay_pct, mean_assay_pct - low) / nullif(3 * sd_assay_pct, 0)")} AS ppk
FROM specs"""


def variance_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's variance into between-batch and within-batch (replicate) components."""
    return capability.compute_variance_components(
        Analysis.fit(read_results(spark, data_dir)).analysed
    )


VARIANCE_COMPONENTS_SQL = f"""
WITH placed AS (
    SELECT product, batch_id, test_date, assay_result_pct AS x, avg(x) OVER test AS test_mean,
        count(*) OVER test AS test_size, avg(x) OVER (PARTITION BY product) AS product_mean
    FROM assay_results WHERE {IN_SPEC} AND {IN_BATCH_TEST}
    WINDOW test AS (PARTITION BY product, batch_id, test_date)),
anova AS (
    SELECT product, count(DISTINCT (batch_id, test_date)) AS k, count(*) AS n,
        sum((x - test_mean) ** 2) / (n - k) AS inside, sum((test_mean - product_mean) ** 2) / (k - 1) AS across,
        (n - sum(test_size) / n) / (k - 1) AS n0
    FROM placed GROUP BY product HAVING k >= 2 AND n > k)
SELECT product, k AS batch_test_count, n AS result_count, {snap_to_zero_sql("inside")} AS within_variance,
    {snap_to_zero_sql("greatest((across - inside) / n0, 0)")} AS between_variance,
    between_variance / nullif(between_variance + within_variance, 0) AS between_share
FROM anova"""


def spec_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's specifications and their effective periods, inferred from the results."""
    return trends.find_spec_periods(read_results(spark, data_dir))


SPEC_CHANGE_HISTORY_SQL = """
WITH days AS (
    SELECT product, test_date::DATE AS day, spec_lower_pct, spec_upper_pct, count(*) AS uses,
        sum(uses) OVER (PARTITION BY product, day) AS results
    FROM assay_results WHERE product IS NOT NULL GROUP BY product, day, spec_lower_pct, spec_upper_pct
    QUALIFY row_number() OVER (PARTITION BY product, day ORDER BY uses DESC, spec_lower_pct, spec_upper_pct) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY day)
        - row_number() OVER (PARTITION BY product, spec_lower_pct, spec_upper_pct ORDER BY day) AS run
    FROM days)
SELECT product, (row_number() OVER (PARTITION BY product ORDER BY min(day)))::INT AS period_no,
    spec_lower_pct, spec_upper_pct, min(day) AS first_day, max(day) AS last_day,
    sum(results)::BIGINT AS result_count, sum(results - uses)::BIGINT AS other_spec_count
FROM runs GROUP BY product, spec_lower_pct, spec_upper_pct, run"""
