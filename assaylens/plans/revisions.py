"""Impact of corrections and new results on the QC status of stored results."""

from pyspark.sql import DataFrame, SparkSession

from assaylens.operators.corrections import find_correction_status_changes
from assaylens.operators.feed import find_results_relabelled_by_feed
from assaylens.plans.shared_sql import (
    ANALYSIS_CTES,
    CORRECTED_CTE,
    MERGED_CTES,
    build_analysis_ctes,
)
from assaylens.sources.tables import read_results, read_table

_STATUS_DIFF_SQL = """
LEFT JOIN (SELECT sample_id, qc_status AS status_before FROM analysed) USING (sample_id)
LEFT JOIN (SELECT sample_id, qc_status AS status_after FROM new_analysed) USING (sample_id)
WHERE status_before IS DISTINCT FROM status_after"""


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results whose status is changed by corrections, directly or through shifted control limits."""
    corrections = read_table(spark, data_dir, "result_corrections")
    return find_correction_status_changes(read_results(spark, data_dir), corrections)


CORRECTION_IMPACT_SQL = f"""
WITH {ANALYSIS_CTES}, {CORRECTED_CTE}, {build_analysis_ctes("corrected", "new_")}
SELECT sample_id, product, original_result_pct AS result_before, assay_result_pct AS result_after,
    status_before, status_after, correction_id IS NOT NULL AS was_corrected
FROM corrected {_STATUS_DIFF_SQL}"""


def relabelled_by_new_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing, unmodified results that are relabelled because the feed shifts their product's limits."""
    return find_results_relabelled_by_feed(
        read_results(spark, data_dir), read_table(spark, data_dir, "result_feed")
    )


RELABELLED_BY_NEW_RESULTS_SQL = f"""
WITH {ANALYSIS_CTES}, {MERGED_CTES}, {build_analysis_ctes("merged", "new_")}
SELECT sample_id, product, batch_id, assay_result_pct, status_before, status_after
FROM merged {_STATUS_DIFF_SQL} AND action = 'kept'"""
