"""Consolidate results from all sources into one current table with source lineage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.jobs.corrections import apply_and_report, get_correction_sample_ids
from assaylens.jobs.publication import publish
from assaylens.operators.analysis import Analysis
from assaylens.operators.corrections import init_correction_columns
from assaylens.operators.deliveries import CheckedFiles
from assaylens.operators.feed import invalid_messages, filter_valid_messages
from assaylens.operators.uploads import with_verdicts
from assaylens.operators.validation import ACCEPTED, coerce_types
from assaylens.plans.shared_sql import (
    FILE_VALIDATION_CTES,
    UPLOAD_VALIDATION_CTES,
    MEASUREMENTS,
    MESSAGE_CTES,
    build_analysis_ctes,
    labelled,
)
from assaylens.scale.lookup import Lookup
from assaylens.scale.ranking import top_n_per_group
from assaylens.scale.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from assaylens.schema import BATCH_TEST_KEY, MEASUREMENT_COLUMNS, RESULT
from assaylens.sources.loads import LoadLog, filter_new_rows
from assaylens.sources.published import ANALYSED_RESULTS
from assaylens.sources.tables import read_results, read_table, replace_table

# Sources in order of precedence, highest first.
SOURCES = ("feed", "stored", "file", "upload")
_RECORD_KEY = ("source", "source_id", "sample_id")


def consolidate(
    results: DataFrame,
    feed: DataFrame,
    files: DataFrame,
    uploads: DataFrame,
    corrections: DataFrame,
    folder: str,
) -> DataFrame:
    """Deduplicate by sample, apply corrections, publish the analysis and return the stored labelled results.

    Valid records are appended to ``records`` with their ``source`` and ``source_id``. Invalid messages, files and
    uploads go to a ``rejected_`` table with their verdict. Deduplication keeps one entire record per sample, ranked
    by ``SOURCES`` order, then latest arrival, then highest id. The other records are written to
    ``displaced_records``. Each run recomputes this from all data received so far, so inputs may arrive in any order
    over any number of runs, provided no upload is split across runs.
    """
    spark = results.sparkSession
    source_dfs = run_concurrently(
        spark,
        lambda: _from_feed(feed, LoadLog(spark, f"{folder}/rejected_messages")),
        lambda: _from_files(files, LoadLog(spark, f"{folder}/rejected_files")),
        lambda: _from_uploads(uploads, LoadLog(spark, f"{folder}/rejected_uploads")),
    )
    stored = results.withColumns(
        {"source": F.lit("stored"), "source_id": F.lit(None).cast("long")}
    )
    incoming = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        source_dfs,
        stored,
    )
    records = LoadLog(spark, f"{folder}/records").append_unseen(incoming, *_RECORD_KEY)

    precedence = [
        F.array_position(F.lit(list(SOURCES)), F.col("source")),
        F.desc("received_at"),
        F.desc("source_id"),
    ]
    conflict_free, conflicting = _split_by_conflict(
        records, get_correction_sample_ids(corrections, folder)
    )
    deduplicated = materialize(
        top_n_per_group(conflicting, ["sample_id"], precedence, 1, "_rank").drop(
            "_rank"
        )
    )
    corrected, _ = run_concurrently(
        spark,
        lambda: materialize(
            apply_and_report(init_correction_columns(deduplicated), corrections, folder)
        ),
        lambda: replace_table(
            filter_new_rows(conflicting, deduplicated, _RECORD_KEY),
            f"{folder}/displaced_records",
        ),
    )
    current = init_correction_columns(conflict_free).unionByName(corrected)
    return publish(Analysis.fit(current), folder, keep_all=True).read(ANALYSED_RESULTS)


def _split_by_conflict(
    records: DataFrame, corrected_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split records into those with a unique ``sample_id`` and no correction, and the rest.

    The first group needs no changes, so only its ids are shuffled. A single join separates the two groups.
    """
    sample_ids = records.select("sample_id").union(corrected_ids)
    duplicate_ids = sample_ids.groupBy("sample_id").count().where(F.col("count") > 1)
    conflict_lookup = Lookup.of(
        duplicate_ids.select("sample_id", F.lit(True).alias("_contested")),
        ["sample_id"],
    )
    joined = materialize(
        conflict_lookup.attach(
            records, "left", salt_by=_RECORD_KEY, match_nulls=True, few_match=True
        )
    )
    conflict_free = joined.where(F.isnull("_contested"))
    conflicting = joined.where("_contested")
    return conflict_free.drop("_contested"), materialize(conflicting.drop("_contested"))


def _from_feed(feed: DataFrame, rejected_log: LoadLog) -> DataFrame:
    rejected_log.append_unseen(invalid_messages(feed).distinct(), "message_id")
    return _as_records(
        filter_valid_messages(feed), "feed", "message_id", "received_at"
    ).distinct()


def _from_files(files: DataFrame, rejected_log: LoadLog) -> DataFrame:
    checked = CheckedFiles.of(files)
    rejected_log.append_unseen(checked.rejected_files, "file_id")
    timestamped = Lookup.of(files.select("file_id", "received_at"), ["file_id"]).attach(
        checked.accepted_records
    )
    return _as_records(timestamped, "file", "file_id", "received_at", "remarks")


def _from_uploads(uploads: DataFrame, rejected_log: LoadLog) -> DataFrame:
    checked = with_verdicts(uploads)
    is_accepted = F.col("verdict") == ACCEPTED
    rejected_log.append_unseen(checked.where(~is_accepted), "row_id")
    return _as_records(coerce_types(checked.where(is_accepted)), "upload", "upload_id")


def _as_records(df: DataFrame, source: str, id_col: str, *extra_cols: str) -> DataFrame:
    return df.select(
        *MEASUREMENT_COLUMNS,
        *extra_cols,
        F.lit(source).alias("source"),
        F.col(id_col).alias("source_id"),
    )


def consolidated_qc_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine stored results, feed, files, uploads and corrections, then label and publish the output."""
    table_names = ("result_feed", "csv_files", "upload_rows", "result_corrections")
    inputs = [
        read_results(spark, data_dir),
        *(read_table(spark, data_dir, table) for table in table_names),
    ]
    current = consolidate(
        *inputs, resolve_output_folder(spark, output_dir, "consolidated")
    )
    return current.select(
        "sample_id",
        "source",
        "source_id",
        *BATCH_TEST_KEY,
        RESULT,
        "correction_id",
        "qc_status",
    )


CONSOLIDATED_QC_RUN_SQL = f"""
WITH offered AS (
    (WITH {MESSAGE_CTES}
    SELECT 1 AS precedence, 'feed' AS source, message_id AS source_id, received_at, {MEASUREMENTS} FROM winners)
    UNION ALL
    SELECT 2, 'stored', NULL, NULL, {MEASUREMENTS} FROM assay_results
    UNION ALL
    (WITH {FILE_VALIDATION_CTES}
    SELECT 3, 'file', file_id, received_at, {MEASUREMENTS} FROM accepted JOIN csv_files USING (file_id))
    UNION ALL
    (WITH {UPLOAD_VALIDATION_CTES}
    SELECT 4, 'upload', upload_id, NULL, {MEASUREMENTS}
    FROM typed JOIN checked USING (upload_id) WHERE verdict = 'accepted')),
in_force AS (
    SELECT * REPLACE (coalesce(corrected_result_pct, assay_result_pct) AS assay_result_pct)
    FROM (SELECT DISTINCT ON (sample_id) * FROM offered ORDER BY precedence, received_at DESC, source_id DESC)
    LEFT JOIN (
        SELECT DISTINCT ON (sample_id) * FROM result_corrections WHERE NOT isnan(corrected_result_pct)
        ORDER BY corrected_at DESC, correction_id DESC
    ) USING (sample_id)),
{build_analysis_ctes("in_force")}
SELECT sample_id, source, source_id, product, batch_id, test_date, assay_result_pct, correction_id, qc_status
FROM ({labelled("in_force LEFT JOIN limits USING (product)")})"""
