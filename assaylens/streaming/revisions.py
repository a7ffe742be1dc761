"""Streaming tables in which a revision upserts the sample's previous result.

Each micro-batch is converted to signed deltas: +1 for a message that becomes the latest for its sample and -1 for
the result it supersedes. Only the affected batch tests or products are recomputed, and always from the current
values, so a superseded value has no residual effect, not even on a minimum or through rounding error.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylens.functions.moments import control_limits, weighted_moments
from assaylens.operators.analysis import (
    baseline_results,
    has_baseline,
    filter_batch_results,
    label,
    summarise_batches,
)
from assaylens.operators.feed import MESSAGE_ORDER
from assaylens.plans.shared_sql import (
    ANALYSIS_CTES,
    MERGED_CTES,
    MESSAGE_CTES,
    build_analysis_ctes,
    labelled,
    build_summary_sql,
)
from assaylens.scale.lookup import Lookup
from assaylens.scale.ranking import get_latest_rows
from assaylens.scale.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from assaylens.schema import BATCH_TEST_KEY, RESULT, SPEC_LOWER, SPEC_UPPER
from assaylens.sources.tables import read_results
from assaylens.streaming.intake import frozen_limits
from assaylens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    read_valid_feed,
)
from assaylens.streaming.state import WEIGHT, ChangeLog

_CLASSIFICATION_COLUMNS = (RESULT, SPEC_LOWER, SPEC_UPPER)


def compute_sample_deltas(
    sample_state: ChangeLog, messages: DataFrame, load_id: int
) -> DataFrame:
    """Return the signed deltas that upsert ``messages`` into the table of each sample's latest message."""
    candidates = get_latest_rows(messages, ["sample_id"], MESSAGE_ORDER).withColumn(
        WEIGHT, F.lit(0)
    )
    if load_id:
        candidates = candidates.unionByName(
            sample_state.read(sample_state.touched_by(messages), load_id - 1)
        )
    # At most two rows per sample: the incoming row (weight 0) and the existing row (weight 1), which wins ties.
    latest_first = Window.partitionBy("sample_id").orderBy(
        *map(F.desc, (*MESSAGE_ORDER, WEIGHT))
    )
    new_weight = (F.row_number().over(latest_first) == 1).cast("long")
    return materialize(
        candidates.withColumn(WEIGHT, new_weight - F.col(WEIGHT)).where(
            F.col(WEIGHT) != 0
        )
    )


def stream_batch_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain ``batch_summary`` from the feed using frozen limits. Empty batch tests are removed."""
    folder = resolve_output_folder(spark, output_dir, "stream-batch-status")
    limits = frozen_limits(spark, data_dir, folder)
    sample_state = ChangeLog(spark, f"{folder}/samples", ["sample_id"])
    members, summary = (
        ChangeLog(spark, f"{folder}/{name}", BATCH_TEST_KEY)
        for name in ("batch_members", "batch_summary")
    )

    def process_micro_batch(messages: DataFrame, load_id: int) -> None:
        sample_deltas = compute_sample_deltas(sample_state, messages, load_id)
        member_deltas = filter_batch_results(sample_deltas).drop(*MESSAGE_ORDER)
        affected_keys, *_ = run_concurrently(
            spark,
            lambda: members.touched_by(member_deltas),
            lambda: members.add(member_deltas, load_id),
            lambda: sample_state.add(sample_deltas, load_id),
        )
        labelled_df = label(
            members.read(affected_keys, load_id), limits, keep_unmatched=True
        )
        summary.replace(affected_keys, summarise_batches(labelled_df), load_id)

    feed = read_valid_feed(spark, data_dir, trigger_config).select(
        "sample_id", *BATCH_TEST_KEY, *_CLASSIFICATION_COLUMNS, *MESSAGE_ORDER
    )
    run_stream(feed, process_micro_batch, folder, trigger_config)
    return summary.rows()


STREAM_BATCH_STATUS_SQL = f"""
WITH {ANALYSIS_CTES}, {MESSAGE_CTES}, judged AS ({labelled("winners LEFT JOIN limits USING (product)")})
{build_summary_sql("judged")}"""


def stream_running_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain ``product_control_limits`` as the feed adds to and revises the stored results.

    The stored results are read once, in the first micro-batch, as messages that any feed message supersedes. Each
    product's baseline is stored as exact counts per distinct value; limited decimal precision keeps cardinality low.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-running-limits")
    required_columns = ("sample_id", "product", *_CLASSIFICATION_COLUMNS)
    sample_state = ChangeLog(spark, f"{folder}/samples", ["sample_id"])
    baselines = ChangeLog(spark, f"{folder}/baseline_values", ["product"])
    limits = ChangeLog(spark, f"{folder}/product_control_limits", ["product"])

    def process_micro_batch(messages: DataFrame, load_id: int) -> None:
        if not load_id:
            stored_df = baseline_results(read_results(spark, data_dir)).select(
                *required_columns
            )
            messages = messages.unionByName(stored_df, allowMissingColumns=True)
        sample_deltas = compute_sample_deltas(sample_state, messages, load_id)
        baseline_deltas = baseline_results(sample_deltas).select(
            "product", RESULT, WEIGHT
        )
        affected_keys, *_ = run_concurrently(
            spark,
            lambda: baselines.touched_by(baseline_deltas),
            lambda: baselines.add(baseline_deltas, load_id),
            lambda: sample_state.add(sample_deltas, load_id),
        )
        limits.replace(
            affected_keys,
            _compute_limits_from_counts(
                materialize(baselines.read(affected_keys, load_id))
            ),
            load_id,
        )

    run_stream(
        read_valid_feed(spark, data_dir, trigger_config).select(
            *required_columns, *MESSAGE_ORDER
        ),
        process_micro_batch,
        folder,
        trigger_config,
    )
    return limits.rows()


def _compute_limits_from_counts(counts: DataFrame) -> DataFrame:
    value, weight = F.col(RESULT), F.col(WEIGHT)
    pivots = counts.groupBy("product").agg(
        (F.sum(weight * value) / F.sum(weight)).alias("pivot")
    )
    mean, sd = weighted_moments(value, weight, F.col("pivot"))
    return (
        Lookup.of(pivots, ["product"])
        .attach(counts, salt_by=[RESULT])
        .groupBy("product")
        .agg(
            mean.alias("reference_mean"),
            sd.alias("reference_sd"),
            F.sum(weight).alias("reference_n"),
        )
        .where(has_baseline())
        .withColumns(control_limits())
    )


STREAM_RUNNING_LIMITS_SQL = (
    f"WITH {MERGED_CTES}, {build_analysis_ctes('merged')} FROM limits"
)
