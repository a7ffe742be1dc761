"""Standard reports: failure rates, batches to investigate, batch drift, instrument flags and totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.operators import reports
from assaylens.operators.analysis import Analysis, batch_means
from assaylens.operators.ordering import batch_order
from assaylens.plans.shared_sql import ANALYSIS_CTES, round_sql
from assaylens.sources.tables import read_results


def product_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-spec rate and out-of-trend count for each product."""
    return reports.flag_rates(Analysis.fit(read_results(spark, data_dir)).analysed)


PRODUCT_FLAG_RATES_SQL = f"""
WITH {ANALYSIS_CTES}
SELECT product, count(*) AS total_results, count(*) FILTER (is_oos) AS oos_results,
    ((20000 * oos_results + total_results) // (2 * total_results)) / 100 AS oos_rate_pct,
    count(*) FILTER (is_oot) AS oot_results
FROM analysed GROUP BY product"""


def investigation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch tests that need investigation across all products, oldest first."""
    summary = Analysis.fit(read_results(spark, data_dir)).batch_summary
    return reports.batches_to_investigate(summary).orderBy(
        "test_date", "product", "batch_id"
    )


INVESTIGATION_LIST_SQL = f"""
WITH {ANALYSIS_CTES}
SELECT * EXCLUDE (min_assay_pct, max_assay_pct, result_count), rank() OVER (ORDER BY test_date) AS date_rank
FROM summary WHERE oos_count + oot_count > 0"""


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean of each batch test with that of the product's previous batch test."""
    means = batch_means(Analysis.fit(read_results(spark, data_dir)).analysed)
    return (
        reports.batch_changes(means).drop("previous_batch_id").orderBy(*batch_order())
    )


BATCH_DRIFT_SQL = f"""
WITH {ANALYSIS_CTES}
SELECT product, batch_id, test_date, mean_assay_pct, lag(mean_assay_pct) OVER in_turn AS previous_batch_mean,
    {round_sql("mean_assay_pct - previous_batch_mean")} AS change_from_previous
FROM summary WINDOW in_turn AS (PARTITION BY product ORDER BY test_date, batch_id)"""


def instrument_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result count, mean and flagged count for each instrument, most flagged first."""
    analysed = Analysis.fit(read_results(spark, data_dir)).analysed
    return reports.instrument_flags(analysed).orderBy(
        "flag_rank", F.asc_nulls_last("instrument_id")
    )


INSTRUMENT_SIGNAL_SQL = f"""
WITH {ANALYSIS_CTES}
SELECT instrument_id, count(*) AS result_count, {round_sql("avg(assay_result_pct)")} AS mean_assay_pct,
    count(*) FILTER (is_oos OR is_oot) AS flagged_results,
    rank() OVER (ORDER BY flagged_results DESC) AS flag_rank
FROM analysed GROUP BY instrument_id"""


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results and batch tests by status, most frequent first, and include the overall totals."""
    analysis = Analysis.fit(read_results(spark, data_dir))
    return reports.run_totals(analysis.analysed, analysis.batch_summary)


STATUS_TOTALS_SQL = f"""
WITH {ANALYSIS_CTES}
SELECT qc_status, count(*) AS result_count,
    (SELECT count(*) FROM summary WHERE batch_status = qc_status) AS batch_test_count,
    (rank() OVER (ORDER BY result_count DESC))::INT AS frequency_rank,
    (SELECT count(*) FROM analysed) AS total_results,
    (SELECT count(DISTINCT batch_id) FROM analysed) AS total_batches
FROM analysed GROUP BY qc_status"""
