"""Drift detection and forecasting of each product's mean assay result, and batch anomaly scoring."""

from pyspark.sql import DataFrame, SparkSession

from assaylens.models.anomalies import ASPECTS, anomaly_scores
from assaylens.models.drift import level_segments, linear_drift
from assaylens.models.forecast import forecast_batch_means
from assaylens.operators.analysis import Analysis, baseline_results, batch_means
from assaylens.plans.shared_sql import (
    ANALYSIS_CTES,
    IN_BATCH_TEST,
    IN_SPEC,
    round_sql,
    snap_to_zero_sql,
)
from assaylens.schema import DEFAULT_CUTOFF
from assaylens.sources.tables import read_results


def product_drift_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear time trend to each product's in-spec results and project it 90 days ahead."""
    return linear_drift(read_results(spark, data_dir))


PRODUCT_DRIFT_REGRESSION_SQL = f"""
WITH timed AS (
    SELECT product, assay_result_pct AS x,
        (epoch_us(test_date) - max(epoch_us(test_date)) OVER (PARTITION BY product)) / 86400e6 AS days
    FROM assay_results WHERE product IS NOT NULL AND {IN_SPEC})
SELECT product, count(*) AS result_count, {snap_to_zero_sql("365 * regr_slope(x, days)")} AS slope_per_year,
    {snap_to_zero_sql("if(min(x) < max(x), corr(x, days) ** 2, NULL)")} AS r_squared,
    regr_intercept(x, days) AS fitted_last_pct, fitted_last_pct + 90 * regr_slope(x, days) AS projected_pct
FROM timed GROUP BY product HAVING min(days) < 0"""


def mean_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segments between change points in each product's mean, as candidates for new baseline periods."""
    return level_segments(read_results(spark, data_dir))


def batch_mean_forecast(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each in-spec batch mean from ``start`` onwards, using only the product's data from earlier days."""
    return forecast_batch_means(
        batch_means(baseline_results(read_results(spark, data_dir))), start
    )


def batch_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank passing batch tests by an anomaly score based on mean, variance, replicate trend and arrival delay."""
    return anomaly_scores(Analysis.fit(read_results(spark, data_dir)).analysed)


BATCH_ANOMALY_SCORES_SQL = f"""
WITH {ANALYSIS_CTES},
tests AS (
    SELECT product, batch_id, test_date, count(*) AS result_count, nullif(result_count - 1, 0) AS freedom,
        avg(assay_result_pct) AS level, var_samp(assay_result_pct) AS variance,
        if(result_count > 2 AND min(replicate) < max(replicate),
            regr_sxy(assay_result_pct, replicate) / sqrt(regr_sxx(assay_result_pct, replicate)), NULL) AS trend,
        ln(1 + abs(max(epoch_us(received_at) - epoch_us(test_date)) / 3600e6)) AS delay
    FROM analysed WHERE {IN_BATCH_TEST}
    GROUP BY product, batch_id, test_date HAVING NOT bool_or(is_oos OR is_oot)),
norms AS (
    SELECT product, avg(level) AS usual_level, avg(delay) AS usual_delay,
        if(count(level) >= 10 AND stddev(level) > 1e-9, stddev(level), NULL) AS level_sd,
        if(count(delay) >= 10 AND stddev(delay) > 1e-9, stddev(delay), NULL) AS delay_sd,
        if(count(variance) >= 10, nullif(weighted_avg(variance, freedom), 0), NULL) AS pooled
    FROM tests GROUP BY product),
compared AS (
    SELECT product, batch_id, test_date, result_count,
        {round_sql("(level - usual_level) / level_sd", 4)} AS level_z,
        {round_sql("(cbrt(variance / pooled) - (1 - 2 / (9 * freedom))) * sqrt(9 * freedom / 2)", 4)} AS scatter_z,
        {round_sql("trend / sqrt(pooled)", 4)} AS pattern_z,
        {round_sql("(delay - usual_delay) / delay_sd", 4)} AS timing_z
    FROM tests JOIN norms USING (product)),
sized AS (
    SELECT *, [coalesce(abs(z), 0) FOR z IN [level_z, scatter_z, pattern_z, timing_z]] AS sizes FROM compared)
SELECT * EXCLUDE sizes, {round_sql("sqrt(list_dot_product(sizes, sizes))", 4)} AS anomaly_score,
    if(list_max(sizes) > 0, {list(ASPECTS)}[list_position(sizes, list_max(sizes))], NULL) AS main_reason,
    row_number() OVER (ORDER BY anomaly_score DESC, product, batch_id, test_date) AS anomaly_rank
FROM sized"""
