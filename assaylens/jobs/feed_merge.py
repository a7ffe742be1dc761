"""Merge the laboratory feed into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.operators.analysis import Analysis
from assaylens.operators.feed import (
    MESSAGE_ORDER,
    init_merge_columns,
    get_current_measurements,
    invalid_messages,
    merge_feed,
)
from assaylens.operators.relabelling import (
    INSERTED,
    apply_summary_changes,
    summary_changes,
)
from assaylens.plans.shared_sql import ANALYSIS_CTES, MERGED_CTES, build_analysis_ctes
from assaylens.scale.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from assaylens.schema import MEASUREMENT_COLUMNS
from assaylens.sources.loads import LoadLog, filter_new_rows
from assaylens.sources.tables import read_results, read_table, replace_table


def store_merged(results: DataFrame, feed: DataFrame, folder: str) -> DataFrame:
    """Write and return the next version of ``merged_results``, including samples from all previous runs.

    Invalid messages are excluded from the merge and appended to ``invalid_messages`` with their verdict.
    """
    spark = results.sparkSession
    versions = LoadLog(spark, f"{folder}/merged_results")
    rejected_log = LoadLog(spark, f"{folder}/invalid_messages")
    base, messages = init_merge_columns(results), feed
    if versions.loads():
        # Replay feed-only samples in case their stored results have arrived since the last run.
        latest = versions.latest(base)
        is_inserted = F.col("action") == INSERTED
        stored = latest.where(~is_inserted)
        message_cols = (*MEASUREMENT_COLUMNS, *MESSAGE_ORDER)
        base = stored.unionByName(
            filter_new_rows(base, stored, ["sample_id"]), allowMissingColumns=True
        )
        messages = feed.select(*message_cols).union(
            latest.where(is_inserted).select(*message_cols)
        )
    merged, _ = run_concurrently(
        spark,
        lambda: versions.write(merge_feed(base, messages)),
        lambda: rejected_log.append_unseen(
            invalid_messages(feed).distinct(), "message_id"
        ),
    )
    return merged


def upsert_feed_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert results from the feed into a stored copy, keeping one row per sample."""
    feed = read_table(spark, data_dir, "result_feed")
    merged = store_merged(
        read_results(spark, data_dir),
        feed,
        resolve_output_folder(spark, output_dir, "merged"),
    )
    return merged.select(*MEASUREMENT_COLUMNS, "message_id", "action")


UPSERT_FEED_RESULTS_SQL = f"WITH {MERGED_CTES} FROM merged"


def refresh_summary(results: DataFrame, feed: DataFrame, folder: str) -> DataFrame:
    """Update ``batch_summary_versions`` and ``product_control_limits``, and return the changes caused by the feed.

    ``feed`` must contain the full feed history. The returned changes are relative to the summary of ``results`` alone.
    ``summary_changes`` logs the changes that produced each stored version, under that version's number. Updated
    control limits can affect batch tests that have no feed messages, so every batch test is compared.
    """
    spark = results.sparkSession
    versions = LoadLog(spark, f"{folder}/batch_summary_versions")
    changelog = LoadLog(spark, f"{folder}/summary_changes")
    is_first_run = not versions.loads()
    before, after = run_concurrently(
        spark,
        lambda: (versions.write if is_first_run else materialize)(
            Analysis.fit(results).batch_summary
        ),
        lambda: Analysis.fit(get_current_measurements(results, feed)),
    )
    changes = materialize(summary_changes(before, after.batch_summary))
    stored = versions.latest(before)
    pending = (
        changes
        if is_first_run
        else materialize(
            summary_changes(stored, apply_summary_changes(before, changes))
        )
    )
    replace_table(after.limits.table, f"{folder}/product_control_limits")
    # Write the summary last so that a retry after a failure finds the same pending changes.
    if not pending.isEmpty():
        version = len(versions.loads())
        changelog.write(pending, version)
        versions.write(apply_summary_changes(stored, pending), version)
    return changes


def refresh_batch_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored batch summary from the feed, and return its inserted, updated and deleted rows."""
    feed = read_table(spark, data_dir, "result_feed")
    return refresh_summary(
        read_results(spark, data_dir),
        feed,
        resolve_output_folder(spark, output_dir, "refreshed"),
    )


REFRESH_BATCH_SUMMARY_SQL = f"""
WITH {ANALYSIS_CTES}, {MERGED_CTES}, {build_analysis_ctes("merged", "new_")}
SELECT product, batch_id, test_date, later.* EXCLUDE (product, batch_id, test_date),
    CASE WHEN earlier.result_count IS NULL THEN 'inserted' WHEN later.result_count IS NULL THEN 'deleted'
        ELSE 'updated' END AS change,
    earlier.batch_status AS status_before
FROM summary AS earlier FULL JOIN new_summary AS later USING (product, batch_id, test_date)
WHERE earlier.result_count IS DISTINCT FROM later.result_count
    OR earlier.oos_count <> later.oos_count OR earlier.oot_count <> later.oot_count
    OR earlier.min_assay_pct <> later.min_assay_pct OR earlier.max_assay_pct <> later.max_assay_pct
    OR abs(earlier.mean_assay_pct - later.mean_assay_pct) > 1e-9"""
