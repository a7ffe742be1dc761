"""Validate incoming files and messages and route them to append-only tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.functions.status import is_flagged, out_of_spec
from assaylens.operators.analysis import Analysis, label
from assaylens.operators.deliveries import CheckedFiles
from assaylens.operators.feed import invalid_messages, filter_valid_messages
from assaylens.operators.validation import ACCEPTED
from assaylens.plans.shared_sql import (
    ANALYSIS_CTES,
    FILE_VALIDATION_CTES,
    IN_SPEC,
    MESSAGE_CTES,
    labelled,
)
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import resolve_output_folder, run_concurrently
from assaylens.schema import CONTROL_LOWER, CONTROL_UPPER, RESULT
from assaylens.sources.loads import LoadLog
from assaylens.sources.tables import read_results
from assaylens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_messages,
    read_stream,
    run_stream,
)


def frozen_limits(spark: SparkSession, data_dir: str, folder: str) -> Lookup:
    """Return the control limits fitted to the stored results on the job's first run. They persist across restarts."""
    limits_log = LoadLog(spark, f"{folder}/frozen_limits")
    limits_df = limits_log.read_or_create(
        lambda: Analysis.fit(read_results(spark, data_dir)).limits.table
    )
    return Lookup.of(limits_df, ["product"])


def stream_csv_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append typed rows from valid CSV files to ``landing`` and record invalid files in ``rejected_files``.

    Returns each file's validation verdict with its total and out-of-specification row counts in the landing table.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-csv-intake")
    landing_log = LoadLog(spark, f"{folder}/landing")
    rejected_log = LoadLog(spark, f"{folder}/rejected_files")

    def route_files(files_df: DataFrame, load_id: int) -> None:
        checked_files = CheckedFiles.of(files_df)
        run_concurrently(
            spark,
            lambda: landing_log.append(checked_files.accepted_records, load_id),
            lambda: rejected_log.append(checked_files.rejected_files, load_id),
        )

    run_stream(
        read_stream(spark, data_dir, "csv_files", trigger_config),
        route_files,
        folder,
        trigger_config,
    )
    landed_counts_df = (
        landing_log.read()
        .groupBy("file_id")
        .agg(
            F.lit(ACCEPTED).alias("verdict"),
            F.count("*").alias("landed_rows"),
            F.count_if(out_of_spec()).alias("landed_oos"),
        )
    )
    return landed_counts_df.unionByName(
        rejected_log.read().select("file_id", "verdict"), allowMissingColumns=True
    ).fillna(0)


STREAM_CSV_INTAKE_SQL = f"""
WITH {FILE_VALIDATION_CTES}
SELECT file_id, verdict, count(record_no) AS landed_rows, count(*) FILTER (NOT {IN_SPEC}) AS landed_oos
FROM verdicts LEFT JOIN accepted USING (file_id) GROUP BY file_id, verdict"""


def stream_validate_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate feed messages, append each to ``accepted`` or ``quarantine``, and return their verdicts."""
    folder = resolve_output_folder(spark, output_dir, "stream-validate-feed")
    accepted_log = LoadLog(spark, f"{folder}/accepted")
    quarantine_log = LoadLog(spark, f"{folder}/quarantine")

    def route_messages(messages_df: DataFrame, load_id: int) -> None:
        run_concurrently(
            spark,
            lambda: accepted_log.append(filter_valid_messages(messages_df), load_id),
            lambda: quarantine_log.append(invalid_messages(messages_df), load_id),
        )

    run_stream(
        deduplicate_messages(
            read_stream(spark, data_dir, "result_feed", trigger_config)
        ),
        route_messages,
        folder,
        trigger_config,
    )
    verdicts_df = (
        accepted_log.read()
        .withColumn("verdict", F.lit(ACCEPTED))
        .unionByName(quarantine_log.read())
    )
    return verdicts_df.select("message_id", "sample_id", "received_at", "verdict")


STREAM_VALIDATE_FEED_SQL = f"WITH {MESSAGE_CTES} SELECT message_id, sample_id, received_at, verdict FROM messages"


def stream_classify_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Classify incoming results against frozen limits, append them to ``labelled_results`` and return that table.

    Flagged results are also written to ``alerts``. Invalid messages are written only to ``invalid_messages``.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-classify")
    limits = frozen_limits(spark, data_dir, folder)
    result_log, alert_log, invalid_log = (
        LoadLog(spark, f"{folder}/{table}")
        for table in ("labelled_results", "alerts", "invalid_messages")
    )

    def route_messages(messages_df: DataFrame, load_id: int) -> None:
        labelled_df = label(
            filter_valid_messages(messages_df), limits, keep_unmatched=True
        )
        run_concurrently(
            spark,
            lambda: result_log.append(labelled_df, load_id),
            lambda: alert_log.append(labelled_df.where(is_flagged()), load_id),
            lambda: invalid_log.append(invalid_messages(messages_df), load_id),
        )

    run_stream(
        deduplicate_messages(
            read_stream(spark, data_dir, "result_feed", trigger_config)
        ),
        route_messages,
        folder,
        trigger_config,
    )
    return result_log.read().select(
        "message_id",
        "sample_id",
        "product",
        RESULT,
        CONTROL_LOWER,
        CONTROL_UPPER,
        "qc_status",
    )


STREAM_CLASSIFY_RESULTS_SQL = f"""
WITH {ANALYSIS_CTES}, {MESSAGE_CTES}
SELECT message_id, sample_id, product, assay_result_pct, control_lower_3sd, control_upper_3sd, qc_status
FROM ({labelled("readings LEFT JOIN limits USING (product)")})"""
