"""Data quality audits of the stored results: records excluded from the analysis and likely data entry errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.operators import data_quality
from assaylens.operators.analysis import Analysis
from assaylens.operators.ordering import result_order
from assaylens.operators.validation import validate
from assaylens.plans.shared_sql import ANALYSIS_CTES, CHART_ORDER, IN_SPEC, labelled
from assaylens.schema import BATCH_TEST_KEY, CONTROL_LOWER, CONTROL_UPPER, RESULT
from assaylens.sources.tables import read_results, read_table


def validated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored results and return them sorted by product, date, batch and replicate."""
    return validate(read_results(spark, data_dir)).orderBy(*result_order())


VALIDATED_RESULTS_SQL = f"FROM assay_results ORDER BY product NULLS LAST, {CHART_ORDER}"


def baseline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with too few in-spec results to compute control limits."""
    return data_quality.find_products_without_limits(read_results(spark, data_dir))


BASELINE_GAPS_SQL = f"""
SELECT product, count(*) AS result_count, count(*) FILTER {IN_SPEC} AS in_spec_count,
    result_count - in_spec_count AS oos_count, max(test_date) AS last_test_date
FROM assay_results WHERE product IS NOT NULL GROUP BY product HAVING in_spec_count < 2"""


def analyse_results_keep_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a QC status to every stored result, including those without control limits, so no failure is dropped."""
    return Analysis.fit(read_results(spark, data_dir)).all_labelled.select(
        "sample_id",
        *BATCH_TEST_KEY,
        RESULT,
        CONTROL_LOWER,
        CONTROL_UPPER,
        F.col(CONTROL_LOWER).isNotNull().alias("has_limits"),
        "qc_status",
    )


ANALYSE_RESULTS_KEEP_ALL_SQL = f"""
WITH {ANALYSIS_CTES}
SELECT sample_id, product, batch_id, test_date, assay_result_pct, control_lower_3sd, control_upper_3sd,
    reference_n IS NOT NULL AS has_limits, qc_status
FROM ({labelled("assay_results LEFT JOIN limits USING (product)")})"""


def record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored, analysed and summarised record counts, and count failures missing from the batch summary."""
    return data_quality.reconcile_records(read_results(spark, data_dir))


RECORD_RECONCILIATION_SQL = f"""
WITH {ANALYSIS_CTES}
SELECT product, count(*) AS stored_count, count(reference_n) AS analysed_count,
    count(reference_n) FILTER (batch_id IS NOT NULL) AS summarised_count,
    stored_count - analysed_count AS no_limits_count, analysed_count - summarised_count AS no_batch_count,
    count(*) FILTER (NOT {IN_SPEC} AND (reference_n IS NULL OR batch_id IS NULL)) AS unsummarised_oos_count
FROM assay_results LEFT JOIN limits USING (product) GROUP BY product"""


def double_entry_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements that were entered more than once under different sample ids."""
    return data_quality.find_duplicate_entries(read_results(spark, data_dir))


DOUBLE_ENTRY_SUSPECTS_SQL = """
SELECT sample_id, product, batch_id, test_date, min(sample_id) OVER copies AS first_sample_id,
    count(*) OVER copies AS copy_count
FROM assay_results
WINDOW copies AS (PARTITION BY product, batch_id, test_date, replicate, assay_result_pct, spec_lower_pct,
    spec_upper_pct, analyst_id, instrument_id)
QUALIFY copy_count > 1"""


def spec_catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise results whose spec limits differ from the catalog or whose product is not in the catalog."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return data_quality.find_catalog_mismatches(read_results(spark, data_dir), catalog)


SPEC_CATALOG_MISMATCHES_SQL = f"""
SELECT product, spec_lower_pct, spec_upper_pct, if(low IS NULL, 'unknown_product', 'other_spec') AS problem,
    count(*) AS result_count, min(test_date) AS first_test_date, max(test_date) AS last_test_date,
    sum(({IN_SPEC} <> (assay_result_pct BETWEEN low AND high))::INT)::BIGINT AS verdict_changes
FROM assay_results
LEFT JOIN (SELECT product, spec_lower_pct AS low, spec_upper_pct AS high FROM product_catalog) USING (product)
WHERE low IS NULL OR low <> spec_lower_pct OR high <> spec_upper_pct
GROUP BY ALL"""


def product_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt product codes and the likely catalog match for each."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return data_quality.find_misspelt_products(read_results(spark, data_dir), catalog)


PRODUCT_CODE_VARIANTS_SQL = rf"""
WITH registered AS (
    SELECT product AS registered_product, lower(regexp_replace(product, '[\s\pZ\p{{Pd}}]', '', 'g')) AS code
    FROM product_catalog QUALIFY count(*) OVER (PARTITION BY code) = 1)
SELECT product, count(*) AS result_count, count(*) FILTER (NOT {IN_SPEC}) AS oos_count,
    max(test_date) AS last_test_date, registered_product
FROM assay_results JOIN registered ON code = lower(regexp_replace(product, '[\s\pZ\p{{Pd}}]', '', 'g'))
WHERE product <> registered_product GROUP BY ALL"""


def result_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delays per instrument and month, including the number of late-arriving failures."""
    return data_quality.compute_arrival_delays(read_results(spark, data_dir))


RESULT_ARRIVAL_DELAYS_SQL = f"""
SELECT instrument_id, date_trunc('month', test_date)::DATE AS month, count(*) AS result_count,
    count(*) - count(received_at) AS undated_count, count(*) FILTER (late) AS late_count,
    count(*) FILTER (late AND NOT {IN_SPEC}) AS late_oos_count,
    avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM (SELECT *, (epoch_us(received_at) - epoch_us(test_date)) / 3600e6 AS delay,
    received_at > test_date + INTERVAL 7 DAY AS late FROM assay_results)
GROUP BY ALL"""
