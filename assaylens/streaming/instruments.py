"""Monitor instruments in the feed. Each message counts as a reading; revisions do not retract earlier readings."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylens.functions.clock import MICROS_PER_HOUR, day_of, to_micros
from assaylens.functions.status import out_of_spec
from assaylens.plans.shared_sql import IN_SPEC, MESSAGE_CTES
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize, resolve_output_folder
from assaylens.schema import RESULT
from assaylens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_messages,
    run_stream,
    read_valid_feed,
)
from assaylens.streaming.state import ChangeLog, with_default_weight, negate_weights

WINDOW_LENGTH = "7 days"
WINDOW_STEP = "1 day"
# Maximum gap between an instrument's consecutive failures within one episode. Must be at least 24 hours.
EPISODE_GAP_HOURS = 48


def stream_instrument_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a ``windows`` table of each instrument's failure rate over seven-day sliding windows of test time."""
    folder = resolve_output_folder(spark, output_dir, "stream-instrument-windows")
    window_log = ChangeLog(
        spark, f"{folder}/windows", ["instrument_id", "window_start"]
    )
    reading_count = F.count("*")
    oos_count = F.count_if(out_of_spec())
    metrics = {
        "reading_count": reading_count,
        "oos_count": oos_count,
        "oos_rate_pct": 100.0 * oos_count / reading_count,
        "mean_assay_pct": F.avg(RESULT),
    }
    windows_df = (
        deduplicate_messages(
            read_valid_feed(spark, data_dir, trigger_config).dropna(
                subset="instrument_id"
            )
        )
        .groupBy("instrument_id", F.window("test_date", WINDOW_LENGTH, WINDOW_STEP))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select("instrument_id", F.col("window.start").alias("window_start"), *metrics)
    )

    def upsert_windows(updates_df: DataFrame, load_id: int) -> None:
        window_log.replace(window_log.touched_by(updates_df), updates_df, load_id)

    run_stream(windows_df, upsert_windows, folder, trigger_config, output_mode="update")
    return window_log.rows()


STREAM_INSTRUMENT_WINDOWS_SQL = f"""
WITH {MESSAGE_CTES}
SELECT instrument_id, (test_date::DATE - days_in::INT)::TIMESTAMP AS window_start, count(*) AS reading_count,
    count(*) FILTER (NOT {IN_SPEC}) AS oos_count, 100 * oos_count / reading_count AS oos_rate_pct,
    avg(assay_result_pct) AS mean_assay_pct
FROM (SELECT *, unnest(range(7)) AS days_in FROM readings WHERE instrument_id IS NOT NULL)
GROUP BY instrument_id, window_start"""


def sessionise_failures(failures_df: DataFrame) -> DataFrame:
    """Sessionise each instrument's failures into episodes, splitting on gaps longer than ``EPISODE_GAP_HOURS``."""
    key_cols = ["instrument_id", "day"]
    dated_df = failures_df.withColumn("day", day_of())
    # Gaps within a day cannot exceed the threshold, so pre-aggregate to one row per day before windowing.
    daily_df = dated_df.groupBy(*key_cols).agg(
        F.min(to_micros()).alias("first"), F.max(to_micros()).alias("last")
    )
    instrument_window = Window.partitionBy("instrument_id").orderBy("day")
    gap_micros = F.col("first") - F.lag("last").over(instrument_window)
    episodes_df = daily_df.withColumn(
        "starts_episode", gap_micros > EPISODE_GAP_HOURS * MICROS_PER_HOUR
    ).select(
        *key_cols, F.count_if("starts_episode").over(instrument_window).alias("episode")
    )
    return (
        Lookup.of(episodes_df, key_cols)
        .attach(dated_df, salt_by=["message_id"])
        .groupBy("instrument_id", "episode")
        .agg(
            F.min("test_date").alias("first_test_date"),
            F.max("test_date").alias("last_test_date"),
            F.count("*").alias("oos_messages"),
            F.count_distinct("sample_id").alias("sample_count"),
            F.count_distinct("product").alias("product_count"),
        )
        .drop("episode")
    )


def stream_oos_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an ``episodes`` table of sessionised failures per instrument, so each fault is reported once.

    A late message can merge two existing episodes, so episodes near a new failure are recomputed.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-episodes")
    failure_log = ChangeLog(spark, f"{folder}/failures", ["instrument_id", "day"])
    episode_log = ChangeLog(spark, f"{folder}/episodes", ["instrument_id"])
    failures_df = (
        read_valid_feed(spark, data_dir, trigger_config)
        .where(out_of_spec() & F.col("instrument_id").isNotNull())
        .select(
            "message_id",
            "instrument_id",
            "test_date",
            "sample_id",
            "product",
            day_of().alias("day"),
        )
    )

    def process_micro_batch(new_failures_df: DataFrame, load_id: int) -> None:
        failure_log.add(new_failures_df, load_id)
        if not load_id:
            episode_log.add(sessionise_failures(new_failures_df), load_id)
            return
        new_days_df = new_failures_df.select(*failure_log.key).distinct()
        existing_episodes_df = episode_log.read(
            episode_log.touched_by(new_failures_df), load_id - 1
        )
        episode_days_df = existing_episodes_df.select(
            "*", _explode_episode_days(margin=math.ceil(EPISODE_GAP_HOURS / 24))
        )
        stale_episodes_df = materialize(
            episode_days_df.join(new_days_df, failure_log.key, "semi")
            .drop("day")
            .distinct()
        )
        affected_keys = failure_log.touched_by(
            new_days_df.union(
                stale_episodes_df.select("instrument_id", _explode_episode_days())
            )
        )
        episode_log.add(
            with_default_weight(
                sessionise_failures(failure_log.read(affected_keys, load_id))
            ).unionByName(negate_weights(stale_episodes_df)),
            load_id,
        )

    run_stream(
        deduplicate_messages(failures_df), process_micro_batch, folder, trigger_config
    )
    return episode_log.rows()


def _explode_episode_days(margin: int = 0) -> Column:
    return F.explode(
        F.sequence(
            day_of("first_test_date") - margin, day_of("last_test_date") + margin
        )
    ).alias("day")


STREAM_OOS_EPISODES_SQL = f"""
WITH {MESSAGE_CTES},
failures AS (
    SELECT *, test_date > lag(test_date) OVER in_turn + INTERVAL 48 HOUR AS after_pause
    FROM readings WHERE instrument_id IS NOT NULL AND NOT {IN_SPEC}
    WINDOW in_turn AS (PARTITION BY instrument_id ORDER BY test_date)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY instrument_id ORDER BY test_date) AS episode
    FROM failures)
SELECT instrument_id, min(test_date) AS first_test_date, max(test_date) AS last_test_date,
    count(*) AS oos_messages, count(DISTINCT sample_id) AS sample_count, count(DISTINCT product) AS product_count
FROM numbered GROUP BY instrument_id, episode"""
