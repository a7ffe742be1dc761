"""Join out-of-specification feed results to their subsequent corrections.

A stream-stream outer join requires watermarks and would drop late data. Instead, both streams are unioned into one
query, and each micro-batch joins new failures to stored corrections, and vice versa, by sample.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.functions.clock import MICROS_PER_DAY, to_micros
from assaylens.functions.status import in_spec, out_of_spec
from assaylens.operators.corrections import CORRECTED_RESULT, filter_valid_corrections
from assaylens.plans.shared_sql import IN_SPEC, MESSAGE_CTES
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from assaylens.schema import RESULT, SPEC_LOWER, SPEC_UPPER
from assaylens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_messages,
    read_stream,
    run_stream,
    read_valid_feed,
)
from assaylens.streaming.state import ChangeLog, with_default_weight, negate_weights

FOLLOW_UP_DAYS = 30
_FAILURE_COLUMNS = (
    "message_id",
    "sample_id",
    RESULT,
    SPEC_LOWER,
    SPEC_UPPER,
    "received_at",
)
_AUDIT_COLUMNS = (
    "message_id",
    "correction_id",
    "sample_id",
    RESULT,
    CORRECTED_RESULT,
    "into_spec",
)


def join_follow_up_corrections(
    failures_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Join each failure to all corrections of its sample made within 30 days after the failure was received."""
    window_micros = FOLLOW_UP_DAYS * MICROS_PER_DAY
    received_micros = to_micros("received_at")
    corrected_micros = to_micros("corrected_at")
    # Include a time bin in the join key so that frequently corrected samples only compare rows close in time.
    bin_start = received_micros - F.pmod(received_micros, F.lit(window_micros))
    binned_failures_df = failures_df.withColumn(
        "period", F.explode(F.array(bin_start, bin_start + window_micros))
    )
    binned_corrections_df = corrections_df.withColumn(
        "period", corrected_micros - F.pmod(corrected_micros, F.lit(window_micros))
    )
    joined_df = Lookup.of(binned_failures_df, ["sample_id", "period"]).attach(
        binned_corrections_df, salt_by=["correction_id"]
    )
    in_window_df = joined_df.where(
        (corrected_micros - received_micros).between(0, window_micros)
    )
    return in_window_df.withColumn("into_spec", in_spec(CORRECTED_RESULT)).select(
        *_AUDIT_COLUMNS
    )


def stream_match_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an ``audit`` table of failing feed results and whether a correction brought them into specification.

    Unmatched failures have null correction columns until a matching correction arrives.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-correction-audit")
    failure_log, correction_log, audit_log = (
        ChangeLog(spark, f"{folder}/{name}", ["sample_id"])
        for name in ("failures", "corrections", "audit")
    )
    failures_df = deduplicate_messages(
        read_valid_feed(spark, data_dir, trigger_config)
        .where(out_of_spec())
        .select(*_FAILURE_COLUMNS)
    )
    corrections_df = filter_valid_corrections(
        read_stream(spark, data_dir, "result_corrections", trigger_config)
    )

    def process_micro_batch(micro_batch_df: DataFrame, load_id: int) -> None:
        new_failures_df = micro_batch_df.dropna(subset="message_id").select(
            *failures_df.columns
        )
        new_corrections_df = micro_batch_df.dropna(subset="correction_id").select(
            *corrections_df.columns
        )
        affected_keys, *_ = run_concurrently(
            spark,
            lambda: audit_log.touched_by(micro_batch_df),
            lambda: failure_log.add(new_failures_df, load_id),
            lambda: correction_log.add(new_corrections_df, load_id),
        )
        matched_df = join_follow_up_corrections(
            new_failures_df, correction_log.read(affected_keys, load_id)
        )
        if load_id:
            matched_df = matched_df.unionByName(
                join_follow_up_corrections(
                    failure_log.read(affected_keys, load_id - 1), new_corrections_df
                )
            )
        matched_df = materialize(matched_df)

        matched_ids = Lookup.of(
            matched_df.select("message_id").distinct(), ["message_id"]
        )
        unmatched_df = matched_ids.attach(
            new_failures_df.select("message_id", "sample_id", RESULT), "anti"
        )
        changes_df = with_default_weight(
            matched_df.unionByName(unmatched_df, allowMissingColumns=True)
        )
        if load_id:
            previous_unmatched_df = audit_log.read(affected_keys, load_id - 1).where(
                F.col("correction_id").isNull()
            )
            changes_df = changes_df.unionByName(
                negate_weights(matched_ids.attach(previous_unmatched_df, "semi"))
            )
        audit_log.add(changes_df, load_id)

    run_stream(
        failures_df.unionByName(corrections_df, allowMissingColumns=True),
        process_micro_batch,
        folder,
        trigger_config,
    )
    return audit_log.rows()


STREAM_MATCH_CORRECTIONS_SQL = f"""
WITH {MESSAGE_CTES}
SELECT message_id, correction_id, readings.sample_id, assay_result_pct, corrected_result_pct,
    corrected_result_pct BETWEEN spec_lower_pct AND spec_upper_pct AS into_spec
FROM readings LEFT JOIN (FROM result_corrections WHERE NOT isnan(corrected_result_pct)) AS corrections
    ON corrections.sample_id = readings.sample_id
    AND corrected_at BETWEEN received_at AND received_at + INTERVAL 30 DAY
WHERE NOT {IN_SPEC}"""
