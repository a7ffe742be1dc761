"""Queries for inspecting and validating delivered files and uploads before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from assaylens.operators import deliveries, uploads
from assaylens.plans.shared_sql import (
    UPLOAD_VALIDATION_CTES,
    CSV_RECORD_CTES,
    MEASUREMENTS,
)
from assaylens.sources.tables import read_table


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered CSV files into string columns, regardless of column order, quoting and line endings."""
    return deliveries.scan_records(read_table(spark, data_dir, "csv_files"))


CSV_SCAN_BY_HEADER_SQL = f"WITH {CSV_RECORD_CTES} FROM records"


def missing_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each delivered file's header."""
    return deliveries.find_missing_columns(read_table(spark, data_dir, "csv_files"))


MISSING_REQUIRED_COLUMNS_SQL = f"""
WITH {CSV_RECORD_CTES}
SELECT file_id, len(absent)::INT AS missing_count, array_to_string(absent, ',') AS missing_columns
FROM headers"""


def coerce_upload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded dates and numbers into typed values. Unparseable values become null."""
    return uploads.parse_cells(read_table(spark, data_dir, "upload_rows"))


COERCE_UPLOAD_CELLS_SQL = f"""
WITH {UPLOAD_VALIDATION_CTES}
SELECT row_id, upload_id, test_date, replicate, assay_result_pct, spec_lower_pct, spec_upper_pct,
    test_date IS NOT NULL AND replicate IS NOT NULL AND assay_result_pct IS NOT NULL
        AND spec_lower_pct IS NOT NULL AND spec_upper_pct IS NOT NULL AS all_parsed
FROM typed"""


def sample_id_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and duplicate sample ids that violate an upload's key constraint."""
    return uploads.find_key_violations(read_table(spark, data_dir, "upload_rows"))


SAMPLE_ID_VIOLATIONS_SQL = f"""
SELECT upload_id, sample_id, if(sample_id IS NULL, 'missing', 'repeated') AS problem, count(*) AS row_count,
    count(DISTINCT row({MEASUREMENTS})) AS version_count, min(row_id) AS first_row_id
FROM upload_rows GROUP BY upload_id, sample_id HAVING sample_id IS NULL OR count(*) > 1"""


def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each validation rule per upload, and report the first violated rule."""
    return uploads.upload_report(read_table(spark, data_dir, "upload_rows"))


UPLOAD_VALIDATION_REPORT_SQL = f"WITH {UPLOAD_VALIDATION_CTES} FROM checked"
