"""Maintain a corrected copy of the results and an audit trail of their values."""

from pyspark.sql import DataFrame, SparkSession

from assaylens.operators.corrections import (
    init_correction_columns,
    ineffective_corrections,
    build_version_history,
    with_corrections,
)
from assaylens.plans.shared_sql import CORRECTED_CTE, IN_SPEC
from assaylens.scale.workspace import resolve_output_folder, run_concurrently
from assaylens.schema import RESULT
from assaylens.sources.loads import LoadLog, filter_new_rows
from assaylens.sources.tables import read_results, read_table, replace_table


def store_corrected(
    results: DataFrame, corrections: DataFrame, folder: str
) -> DataFrame:
    """Write and return the next version of ``corrected_results``, including samples from all previous runs.

    All ``corrections`` are retained, so one that arrives before its sample is applied once the sample arrives.
    Corrections with no numeric value or no matching sample are written to ``ineffective_corrections``.
    """
    versions = LoadLog(results.sparkSession, f"{folder}/corrected_results")
    base = init_correction_columns(results)
    if versions.loads():
        stored = versions.latest(base)
        base = stored.unionByName(
            filter_new_rows(base, stored, ["sample_id"]), allowMissingColumns=True
        )
    return versions.write(apply_and_report(base, corrections, folder))


def apply_and_report(
    results: DataFrame, corrections: DataFrame, folder: str
) -> DataFrame:
    """Add to the stored ``corrections``, report the ``ineffective_corrections`` and return ``traced`` corrected."""
    corrections = LoadLog(results.sparkSession, f"{folder}/corrections").append_unseen(
        corrections, "correction_id"
    )
    corrected, _ = run_concurrently(
        results.sparkSession,
        lambda: with_corrections(results, corrections),
        lambda: replace_table(
            ineffective_corrections(corrections, results),
            f"{folder}/ineffective_corrections",
        ),
    )
    return corrected


def get_correction_sample_ids(corrections: DataFrame, folder: str) -> DataFrame:
    """Return the ``sample_id`` of each new and stored correction. :func:`apply_and_report` needs only these samples."""
    sample_ids = corrections.select("sample_id")
    log = LoadLog(corrections.sparkSession, f"{folder}/corrections")
    return (
        sample_ids.union(log.read().select("sample_id")) if log.loads() else sample_ids
    )


def apply_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corrections to a stored copy of the results, retaining the original values for auditing."""
    corrections = read_table(spark, data_dir, "result_corrections")
    folder = resolve_output_folder(spark, output_dir, "corrected")
    corrected = store_corrected(read_results(spark, data_dir), corrections, folder)
    return corrected.select(
        "sample_id",
        "product",
        "batch_id",
        RESULT,
        "original_result_pct",
        "correction_id",
    )


APPLY_CORRECTIONS_SQL = f"""
WITH {CORRECTED_CTE}
SELECT sample_id, product, batch_id, assay_result_pct, original_result_pct, correction_id FROM corrected"""


def store_history(results: DataFrame, corrections: DataFrame, folder: str) -> DataFrame:
    """Append new corrections to the ``corrections`` table and rebuild ``result_history`` from the full table.

    A late-arriving correction can fall between existing ones and renumber subsequent versions.
    """
    corrections = LoadLog(results.sparkSession, f"{folder}/corrections").append_unseen(
        corrections, "correction_id"
    )
    return replace_table(
        build_version_history(results, corrections), f"{folder}/result_history"
    )


def result_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each result with its validity interval."""
    corrections = read_table(spark, data_dir, "result_corrections")
    return store_history(
        read_results(spark, data_dir),
        corrections,
        resolve_output_folder(spark, output_dir, "history"),
    )


RESULT_VERSION_HISTORY_SQL = f"""
WITH entries AS (
    SELECT sample_id, NULL::BIGINT AS correction_id, assay_result_pct, NULL::TIMESTAMP AS valid_from,
        spec_lower_pct, spec_upper_pct
    FROM assay_results
    UNION ALL
    SELECT sample_id, correction_id, corrected_result_pct, corrected_at, spec_lower_pct, spec_upper_pct
    FROM assay_results JOIN result_corrections USING (sample_id) WHERE NOT isnan(corrected_result_pct)),
changes AS (
    FROM entries WINDOW in_turn AS (PARTITION BY sample_id ORDER BY valid_from NULLS FIRST, correction_id)
    QUALIFY assay_result_pct IS DISTINCT FROM lag(assay_result_pct) OVER in_turn)
SELECT sample_id, (row_number() OVER in_turn - 1)::INT AS version, correction_id, assay_result_pct, valid_from,
    lead(valid_from) OVER in_turn AS valid_to, NOT {IN_SPEC} AS is_oos
FROM changes WINDOW in_turn AS (PARTITION BY sample_id ORDER BY valid_from NULLS FIRST, correction_id)"""
