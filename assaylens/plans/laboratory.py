"""Comparisons of instruments and analysts."""

from pyspark.sql import DataFrame, SparkSession

from assaylens.models.instrument_groups import cluster_instruments
from assaylens.operators import laboratory
from assaylens.operators.analysis import Analysis
from assaylens.plans.shared_sql import (
    ANALYSIS_CTES,
    IN_BATCH_TEST,
    IN_SPEC,
    snap_to_zero_sql,
)
from assaylens.sources.tables import read_results


def instrument_flag_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected flag counts per instrument, adjusting for product mix."""
    return laboratory.compare_flags_to_expected(
        Analysis.fit(read_results(spark, data_dir)).analysed
    )


INSTRUMENT_FLAG_COMPARISON_SQL = f"""
WITH {ANALYSIS_CTES}
SELECT instrument_id, count(*) AS result_count, count(*) FILTER (flagged) AS flagged_results,
    100 * flagged_results / result_count AS flag_rate_pct, sum(p) AS expected_flags,
    {snap_to_zero_sql("(flagged_results - expected_flags) / nullif(sqrt(sum(p * (1 - p))), 0)")} AS z_score
FROM (SELECT *, is_oos OR is_oot AS flagged, avg(flagged::INT) OVER (PARTITION BY product) AS p FROM analysed)
GROUP BY instrument_id"""


def instrument_monthly_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's monthly bias and standard deviation, using z-scores to compare across products."""
    return laboratory.compute_monthly_bias(
        Analysis.fit(read_results(spark, data_dir)).standardised
    )


INSTRUMENT_MONTHLY_BIAS_SQL = f"""
WITH {ANALYSIS_CTES}
SELECT instrument_id, date_trunc('month', test_date)::DATE AS month, count(*) AS result_count,
    count(DISTINCT product) AS product_count, {snap_to_zero_sql("avg(z)")} AS mean_z, {snap_to_zero_sql("stddev_samp(z)")} AS sd_z
FROM (SELECT *, (assay_result_pct - reference_mean) / reference_sd AS z FROM analysed WHERE reference_sd > 0)
WHERE NOT is_oos AND instrument_id IS NOT NULL GROUP BY ALL"""


def instrument_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instruments into three groups by bias and variability, for calibration and maintenance planning."""
    return cluster_instruments(Analysis.fit(read_results(spark, data_dir)).standardised)


def analyst_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each analyst's repeatability (relative standard deviation of replicates) and failure count."""
    return laboratory.compute_repeatability(read_results(spark, data_dir))


ANALYST_REPEATABILITY_SQL = f"""
WITH replicate_sets AS (
    SELECT analyst_id, count(*) - 1 AS weight, 100 * stddev_samp(assay_result_pct) / avg(assay_result_pct) AS rsd
    FROM assay_results WHERE {IN_BATCH_TEST}
    GROUP BY analyst_id, product, batch_id, test_date HAVING count(*) > 1 AND avg(assay_result_pct) > 0),
analysts AS (
    SELECT analyst_id, count(*) AS result_count, count(*) FILTER (NOT {IN_SPEC}) AS oos_count
    FROM assay_results WHERE analyst_id IS NOT NULL GROUP BY analyst_id)
SELECT analysts.*, count(rsd) AS set_count,
    {snap_to_zero_sql("sqrt(sum(weight * rsd * rsd) / sum(weight))")} AS pooled_rsd_pct,
    {snap_to_zero_sql("max(rsd)")} AS max_rsd_pct
FROM analysts LEFT JOIN replicate_sets USING (analyst_id) GROUP BY ALL"""


def discordant_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single outliers among the replicates of each batch test, whether or not they are in spec."""
    return laboratory.find_discordant_replicates(read_results(spark, data_dir))


DISCORDANT_REPLICATES_SQL = f"""
WITH placed AS (
    SELECT *, assay_result_pct AS x, count(*) OVER test AS n, x - avg(x) OVER test AS deviation,
        avg(x) OVER (test ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS others,
        bool_and{IN_SPEC} OVER test AS sound
    FROM assay_results WHERE {IN_BATCH_TEST} WINDOW test AS (PARTITION BY product, batch_id, test_date)),
scatter AS (
    SELECT product, sqrt(sum(deviation ** 2) / sum(1 - 1 / n)) AS sd FROM placed WHERE sound AND n > 1
    GROUP BY product HAVING sd > 1e-9)
SELECT sample_id, product, batch_id, test_date, analyst_id, instrument_id, assay_result_pct,
    others AS others_mean_pct, (x - others) / (sd * sqrt(1 + 1 / (n - 1))) AS score
FROM placed JOIN scatter USING (product) WINDOW test AS (PARTITION BY product, batch_id, test_date)
QUALIFY abs(score) > 4 AND abs(deviation) = max(abs(deviation)) OVER test
    AND abs(max(deviation) OVER test + min(deviation) OVER test) > 1e-9
    AND count(*) OVER (PARTITION BY product, batch_id, test_date, x) = 1"""
