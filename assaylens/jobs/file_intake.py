"""Run the full QC analysis on ingested CSV files, either combined or per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.functions.status import flag_counts
from assaylens.jobs.publication import publish
from assaylens.operators.analysis import THIN_BASELINE, Analysis, summarise_batches
from assaylens.operators.deliveries import CheckedFiles
from assaylens.operators.validation import ACCEPTED
from assaylens.plans.shared_sql import (
    FILE_VALIDATION_CTES,
    FLAG_COUNTS,
    IN_SPEC,
    build_analysis_ctes,
)
from assaylens.scale.lookup import Lookup
from assaylens.scale.ranking import get_latest_rows
from assaylens.scale.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from assaylens.schema import BATCH_TEST_KEY, RESULT
from assaylens.sources.published import ANALYSED_RESULTS, BATCH_SUMMARY
from assaylens.sources.tables import read_table, replace_table

COMPLETED = "completed"


def combine_valid_files(checked_files: CheckedFiles, folder: str) -> DataFrame:
    """Publish the combined analysis of all valid files and return the stored labelled results.

    Samples are deduplicated by ``sample_id``, keeping the row from the most recently received file. Invalid files
    are quarantined in full in ``rejected_files``. If they arrived already split into records, they are listed there
    and their contents are written to ``rejected_records``.
    """
    if checked_files.texts is not None:
        replace_table(checked_files.rejected_texts, f"{folder}/rejected_records")
    received_at_lookup = Lookup.of(
        checked_files.files.select("file_id", "received_at"), ["file_id"]
    )
    latest_df = get_latest_rows(
        received_at_lookup.attach(checked_files.accepted_records),
        ["sample_id"],
        ["received_at", "file_id"],
    )
    tables, _ = run_concurrently(
        checked_files.files.sparkSession,
        lambda: publish(Analysis.fit(materialize(latest_df)), folder),
        lambda: replace_table(checked_files.rejected_files, f"{folder}/rejected_files"),
    )
    return tables.read(ANALYSED_RESULTS)


def csv_intake_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each input file, combine the accepted files, label their results and publish the tables."""
    checked_files = CheckedFiles.of(read_table(spark, data_dir, "csv_files"))
    analysed_df = combine_valid_files(
        checked_files, resolve_output_folder(spark, output_dir, "csv-intake")
    )
    return analysed_df.select(
        "sample_id", "file_id", *BATCH_TEST_KEY, RESULT, "qc_status"
    )


CSV_INTAKE_RUN_SQL = f"""
WITH {FILE_VALIDATION_CTES},
pooled AS (
    SELECT accepted.* FROM accepted JOIN csv_files USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY received_at DESC, file_id DESC) = 1),
{build_analysis_ctes("pooled")}
SELECT sample_id, file_id, product, batch_id, test_date, assay_result_pct, qc_status FROM analysed"""


def analyse_each_file(checked_files: CheckedFiles, folder: str) -> DataFrame:
    """Analyse each file against its own control limits and return its totals or failure reason.

    All files are analysed in the same Spark jobs, with ``file_id`` as part of every key. A failed file
    writes no results and does not block the other files.
    """
    analysis = Analysis.fit(checked_files.accepted_records, scope=["file_id"])
    thin_baseline_df = analysis.thin_baselines.select(
        "file_id", F.lit(THIN_BASELINE).alias("outcome")
    ).distinct()
    outcome = F.coalesce(
        F.nullif("verdict", F.lit(ACCEPTED)), "outcome", F.lit(COMPLETED)
    ).alias("outcome")
    outcome_lookup = Lookup.of(
        checked_files.verdicts.table.join(thin_baseline_df, "file_id", "left").select(
            "file_id", outcome
        ),
        ["file_id"],
    )

    is_completed = F.col("outcome") == COMPLETED
    completed_df = (
        outcome_lookup.attach(analysis.analysed).where(is_completed).drop("outcome")
    )
    analysed_df, _ = run_concurrently(
        checked_files.files.sparkSession,
        lambda: replace_table(completed_df, f"{folder}/{ANALYSED_RESULTS}"),
        lambda: replace_table(
            summarise_batches(completed_df, ["file_id"]), f"{folder}/{BATCH_SUMMARY}"
        ),
    )
    totals_df = analysed_df.groupBy("file_id").agg(
        *flag_counts(), F.count_distinct("batch_id").alias("batch_count")
    )
    metric_columns = ("result_count", "batch_count", "oos_count", "oot_count")
    report_df = outcome_lookup.table.join(totals_df, "file_id", "left").select(
        "file_id",
        "outcome",
        *[
            F.when(is_completed, F.zeroifnull(name)).alias(name)
            for name in metric_columns
        ],
    )
    return replace_table(report_df, f"{folder}/file_outcomes")


def per_file_qc_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the complete analysis separately for each input file."""
    checked_files = CheckedFiles.of(read_table(spark, data_dir, "csv_files"))
    return analyse_each_file(
        checked_files, resolve_output_folder(spark, output_dir, "per-file")
    )


PER_FILE_QC_RUNS_SQL = f"""
WITH {FILE_VALIDATION_CTES}, {build_analysis_ctes("accepted", keys="file_id, product")},
thin AS (
    SELECT file_id FROM accepted WHERE product IS NOT NULL AND {IN_SPEC}
    GROUP BY file_id, product HAVING count(*) = 1),
totals AS (SELECT file_id, {FLAG_COUNTS}, count(DISTINCT batch_id) AS batch_count FROM analysed GROUP BY file_id),
outcomes AS (
    SELECT file_id, CASE WHEN verdict <> 'accepted' THEN verdict
        WHEN file_id IN (FROM thin) THEN 'thin_baseline' ELSE 'completed' END AS outcome
    FROM verdicts)
SELECT file_id, outcome,
    if(outcome = 'completed', coalesce(result_count, 0), NULL) AS result_count,
    if(outcome = 'completed', coalesce(batch_count, 0), NULL) AS batch_count,
    if(outcome = 'completed', coalesce(oos_count, 0), NULL) AS oos_count,
    if(outcome = 'completed', coalesce(oot_count, 0), NULL) AS oot_count
FROM outcomes LEFT JOIN totals USING (file_id)"""
