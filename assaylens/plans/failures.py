"""Queries for investigating out-of-specification results."""

from pyspark.sql import DataFrame, SparkSession

from assaylens.models.failure_patterns import failure_patterns
from assaylens.operators import failures
from assaylens.operators.analysis import Analysis, summarise_batches
from assaylens.operators.sketches import find_frequent_failure_sources
from assaylens.plans.shared_sql import (
    ANALYSIS_CTES,
    IN_BATCH_TEST,
    IN_SPEC,
    labelled,
    build_summary_sql,
)
from assaylens.sources.tables import read_results, read_table


def retest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed batch test and whether the next test of the same batch confirmed the failure."""
    return failures.match_retests(read_results(spark, data_dir))


RETEST_OUTCOMES_SQL = f"""
WITH tests AS (
    SELECT product, batch_id, test_date, count(*) FILTER (NOT {IN_SPEC}) AS oos_count,
        avg(assay_result_pct) AS mean
    FROM assay_results WHERE {IN_BATCH_TEST} GROUP BY ALL)
SELECT * EXCLUDE mean, lead(test_date) OVER in_turn AS retest_date,
    (epoch_us(retest_date) - epoch_us(test_date)) / 3600e6 AS hours_to_retest,
    lead(mean) OVER in_turn AS retest_mean_pct,
    CASE WHEN retest_date IS NULL THEN 'not_retested'
        WHEN lead(oos_count) OVER in_turn > 0 THEN 'confirmed' ELSE 'not_confirmed' END AS outcome
FROM tests WINDOW in_turn AS (PARTITION BY product, batch_id ORDER BY test_date) QUALIFY oos_count > 0"""


def batch_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each batch's disposition from all its tests: hold, investigate, review or no action."""
    return failures.compute_batch_dispositions(
        summarise_batches(Analysis.fit(read_results(spark, data_dir)).all_labelled)
    )


BATCH_DISPOSITIONS_SQL = f"""
WITH {ANALYSIS_CTES}, judged AS ({labelled("assay_results LEFT JOIN limits USING (product)")})
SELECT product, batch_id, count(*) AS test_count, count(*) FILTER (oos_count > 0) AS failed_tests,
    min(test_date) AS first_test_date, max(test_date) AS last_test_date,
    arg_max(batch_status, (oos_count, oot_count)) AS worst_status, arg_max(batch_status, test_date) AS latest_status,
    CASE WHEN latest_status = 'OOS' THEN 'hold' WHEN failed_tests > 0 THEN 'investigate'
        WHEN worst_status = 'OOT' THEN 'review' ELSE 'none' END AS action
FROM ({build_summary_sql("judged")}) GROUP BY product, batch_id"""


def investigation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by investigation status (uninvestigated, open or closed) per product and quarter."""
    investigations = read_table(spark, data_dir, "investigations")
    return failures.summarise_investigations(
        read_results(spark, data_dir), investigations
    )


INVESTIGATION_BACKLOG_SQL = f"""
WITH failed AS (
    SELECT sample_id, product, test_date, count(investigation_id) AS opened, count(closed_at) AS closed,
        (epoch_us(max(closed_at)) - epoch_us(test_date)) / 86400e6 AS days
    FROM assay_results LEFT JOIN investigations USING (sample_id) WHERE NOT {IN_SPEC}
    GROUP BY sample_id, product, test_date)
SELECT product, date_trunc('quarter', test_date)::DATE AS quarter, count(*) AS oos_count,
    count(*) FILTER (opened = 0) AS uninvestigated_count, count(*) FILTER (closed < opened) AS open_count,
    oos_count - uninvestigated_count - open_count AS closed_count,
    avg(days) FILTER (closed = opened) AS mean_days_to_close
FROM failed GROUP BY product, quarter"""


def oos_instrument_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the other results from the same instrument within 24 hours of each failure.

    This helps distinguish instrument problems from product problems.
    """
    return failures.compute_instrument_context(read_results(spark, data_dir))


OOS_INSTRUMENT_CONTEXT_SQL = f"""
WITH judged AS (SELECT *, NOT {IN_SPEC} AS failed FROM assay_results)
SELECT own.sample_id, own.instrument_id, own.test_date, count(other.sample_id) AS neighbour_count,
    count(*) FILTER (other.failed) AS neighbour_oos_count,
    count(*) FILTER (other.failed AND other.product IS DISTINCT FROM own.product) AS other_product_oos_count,
    avg(other.assay_result_pct) AS neighbour_mean_pct
FROM (FROM judged WHERE failed) AS own
LEFT JOIN judged AS other ON other.instrument_id = own.instrument_id AND other.sample_id <> own.sample_id
    AND other.test_date BETWEEN own.test_date - INTERVAL 24 HOUR AND own.test_date + INTERVAL 24 HOUR
GROUP BY own.sample_id, own.instrument_id, own.test_date"""


def linked_oos_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures into cases, linking those from the same batch or from the same instrument on the same day."""
    return failures.group_linked_failures(read_results(spark, data_dir))


def approx_frequent_oos_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, batches, analysts and instruments that account for at least 1% of all failures."""
    return find_frequent_failure_sources(read_results(spark, data_dir))


def excess_failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten combinations of product, instrument, analyst and month that best explain excess failures."""
    return failure_patterns(read_results(spark, data_dir))
