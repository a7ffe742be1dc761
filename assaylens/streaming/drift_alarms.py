"""Detect early drift in the mean result of each subject (a product or an instrument).

Results are standardised to z-scores using their product's frozen limits, so instruments can be monitored across
products. Each subject's daily mean z-scores over the last week are compared with a baseline of the preceding 90
days. The baseline is a rolling window, so a sustained shift raises alarms until the baseline absorbs it. Each day
counts as one observation, because same-day results share batches and conditions.

Products without a frozen SD are scored after a warm-up period, using the mean and SD of their first days in the feed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylens.functions.clock import day_of
from assaylens.functions.moments import partial_moments, pooled_moments
from assaylens.functions.numeric import FLOAT_TOLERANCE, finite_or_null
from assaylens.operators.analysis import baseline_results
from assaylens.plans.shared_sql import ANALYSIS_CTES, IN_SPEC, MESSAGE_CTES
from assaylens.scale.lookup import Lookup
from assaylens.scale.ranking import top_n_per_group
from assaylens.scale.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from assaylens.schema import RESULT, SPEC_LOWER, SPEC_UPPER
from assaylens.sources.tables import read_results
from assaylens.streaming.intake import frozen_limits
from assaylens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_messages,
    run_stream,
    read_valid_feed,
)
from assaylens.streaming.state import (
    WEIGHT,
    ChangeLog,
    with_default_weight,
    negate_weights,
)

RECENT_DAYS = 7
BASELINE_DAYS = 90
# Minimum number of days with results in the recent and baseline windows.
MINIMUM_RECENT = 3
MINIMUM_BASELINE = 20
# Alarm threshold for the shift, in standard errors.
ALARM_SCORE = 4.0
# Clip z-scores to this magnitude so that a single outlier does not raise an alarm.
MAX_Z_SCORE = 4.0
# Test days used to estimate a new product's mean and SD. The warm-up is extended until the SD is positive.
WARM_UP_DAYS = 7

_SUBJECT_KEY = ("subject_type", "subject")
_SCALE_COLUMNS = ("product", "reference_mean", "reference_sd", "warm_until")
_SUM_COLUMNS = ("arrived", "readings", "live", "total")


def compute_warm_up_scales(readings_df: DataFrame) -> DataFrame:
    """Return the mean and SD of each product's first in-spec readings, with the warm-up end date ``warm_until``."""
    finite_df = baseline_results(readings_df).where(
        finite_or_null(F.col(RESULT)).isNotNull()
    )
    daily_df = finite_df.groupBy("product", F.col("day").alias("warm_until")).agg(
        *partial_moments(F.col(RESULT))
    )
    cumulative_window = (
        Window.partitionBy("product")
        .orderBy("warm_until")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    pooled_df = daily_df.withColumns(
        {
            "pivot": F.first("part_mean").over(cumulative_window),
            "days": F.count("*").over(cumulative_window),
        }
    )
    pooled_df = pooled_df.withColumns(pooled_moments(cumulative_window, F.col("pivot")))
    eligible_df = _filter_positive_sd(pooled_df.where(F.col("days") >= WARM_UP_DAYS))
    return top_n_per_group(eligible_df, ["product"], ["warm_until"], 1, "rank").select(
        *_SCALE_COLUMNS
    )


def aggregate_daily_levels(readings_df: DataFrame, scales: Lookup) -> DataFrame:
    """Aggregate weighted readings by day for each product and instrument.

    Returns weighted counts of feed readings (``arrived``), scored readings (``readings``) and scored feed
    readings (``live``), plus the weighted sum of clipped z-scores (``total``).
    """
    z_score = (F.col(RESULT) - F.col("reference_mean")) / F.col("reference_sd")
    clipped_z_score = F.least(
        F.greatest(z_score, F.lit(-MAX_Z_SCORE)), F.lit(MAX_Z_SCORE)
    )
    is_scored = F.coalesce(
        F.col("day") > F.col("warm_until"), F.col("reference_sd").isNotNull()
    )
    is_from_feed = F.col("message_id").isNotNull()
    weight = F.col(WEIGHT)
    contributions_df = scales.attach(readings_df, "left").select(
        "product",
        F.col("instrument_id").alias("instrument"),
        "day",
        (weight * is_from_feed.cast("int")).alias("arrived"),
        (weight * is_scored.cast("int")).alias("readings"),
        (weight * (is_scored & is_from_feed).cast("int")).alias("live"),
        F.when(is_scored, weight * clipped_z_score).otherwise(0).alias("total"),
    )
    return _sum_by_day(
        contributions_df.unpivot(
            ["day", *_SUM_COLUMNS], ["product", "instrument"], *_SUBJECT_KEY
        ).dropna(subset="subject")
    )


def compute_shift_scores(levels_df: DataFrame) -> DataFrame:
    """Compute ``shift_score`` for each day from :func:`aggregate_daily_levels` that can be compared with a baseline.

    Only days whose results mostly come from the feed are scored, so revisions do not raise alarms on historical data.
    """
    daily_df = levels_df.where(F.col("readings") > 0).withColumn(
        "level", F.col("total") / F.col("readings")
    )
    # There is one row per subject and calendar day, so window partitions stay small.
    subject_window = Window.partitionBy(*_SUBJECT_KEY).orderBy(F.unix_date("day"))
    recent_window = subject_window.rangeBetween(1 - RECENT_DAYS, 0)
    baseline_window = subject_window.rangeBetween(
        1 - RECENT_DAYS - BASELINE_DAYS, -RECENT_DAYS
    )
    stats_df = daily_df.withColumns(
        {
            "recent_days": F.count("level").over(recent_window),
            "recent_z": F.avg("level").over(recent_window),
            "baseline_days": F.count("level").over(baseline_window),
            "baseline_z": F.avg("level").over(baseline_window),
            "spread": F.stddev_samp("level").over(baseline_window),
        }
    )
    has_enough_days = (F.col("recent_days") >= MINIMUM_RECENT) & (
        F.col("baseline_days") >= MINIMUM_BASELINE
    )
    standard_error = F.col("spread") * F.sqrt(
        1 / F.col("recent_days") + 1 / F.col("baseline_days")
    )
    return (
        stats_df.where(
            has_enough_days
            & (F.col("spread") > FLOAT_TOLERANCE)
            & (2 * F.col("live") > F.col("readings"))
        )
        .withColumn(
            "shift_score",
            F.try_divide(F.col("recent_z") - F.col("baseline_z"), standard_error),
        )
        .drop(*_SUM_COLUMNS, "level", "spread")
    )


def stream_drift_alarms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an ``alarms`` table of the days on which drift is detected for a product or instrument.

    Stored results seed the initial baselines. Late data can raise or retract an alarm for an earlier day.
    The ``unwatched`` table lists feed subjects with too few results for any day to be scored.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-drift-alarms")
    limits = frozen_limits(spark, data_dir, folder)
    usable_limits_df = _filter_positive_sd(limits.table).withColumn(
        "warm_until", F.lit(None).cast("date")
    )
    frozen_scales = limits.with_table(usable_limits_df.select(*_SCALE_COLUMNS))
    new_product_state = _NewProductState(spark, folder)
    level_log, alarm_log, unmonitored_log = (
        ChangeLog(spark, f"{folder}/{name}", _SUBJECT_KEY)
        for name in ("levels", "alarms", "unwatched")
    )
    reading_cols = (
        "sample_id",
        "product",
        "instrument_id",
        day_of().alias("day"),
        RESULT,
        SPEC_LOWER,
        SPEC_UPPER,
    )

    def process_micro_batch(messages_df: DataFrame, load_id: int) -> None:
        readings_df = messages_df
        if not load_id:
            readings_df = readings_df.unionByName(
                read_results(spark, data_dir).select(*reading_cols),
                allowMissingColumns=True,
            )
        changes_df = aggregate_daily_levels(
            with_default_weight(frozen_scales.attach(readings_df, "semi")),
            frozen_scales,
        )
        changes_df = materialize(
            changes_df.union(
                new_product_state.level_changes(
                    frozen_scales.attach(messages_df, "anti"), load_id
                )
            )
        )
        affected_keys = level_log.touched_by(changes_df)
        levels_df = materialize(
            _sum_by_day(
                changes_df.union(
                    level_log.read(affected_keys, load_id - 1).drop(WEIGHT)
                )
                if load_id
                else changes_df
            )
        )

        scores_df = compute_shift_scores(levels_df)
        direction = F.when(F.col("shift_score") > 0, "up").otherwise("down")
        alarms_df = scores_df.where(F.abs("shift_score") > ALARM_SCORE).withColumn(
            "direction", direction
        )
        unmonitored_df = (
            levels_df.where(F.col("arrived") > 0)
            .select(*_SUBJECT_KEY)
            .subtract(scores_df.select(*_SUBJECT_KEY))
        )
        run_concurrently(
            spark,
            lambda: level_log.replace(affected_keys, levels_df, load_id),
            lambda: alarm_log.replace(affected_keys, alarms_df, load_id),
            lambda: unmonitored_log.replace(affected_keys, unmonitored_df, load_id),
        )

    feed_df = read_valid_feed(spark, data_dir, trigger_config).select(
        "message_id", *reading_cols
    )
    run_stream(
        deduplicate_messages(feed_df), process_micro_batch, folder, trigger_config
    )
    return alarm_log.rows()


class _NewProductState:
    """Persisted readings and scaling parameters (mean and SD) for products without a frozen SD."""

    def __init__(self, spark: SparkSession, folder: str):
        self._readings = ChangeLog(spark, f"{folder}/new_product_readings", ["product"])
        self._scales = ChangeLog(spark, f"{folder}/new_product_scales", ["product"])

    def level_changes(self, incoming_df: DataFrame, load_id: int) -> DataFrame:
        """Store incoming readings and return the resulting changes to the :func:`aggregate_daily_levels` output.

        A product's history is only reread and rescored when a new reading falls within its warm-up period.
        """
        incoming_df = with_default_weight(incoming_df)
        self._readings.add(incoming_df.dropna(subset="product"), load_id)
        if not load_id:
            scales = Lookup.of(compute_warm_up_scales(incoming_df), ["product"])
            self._scales.add(scales.table, load_id)
            return aggregate_daily_levels(incoming_df, scales)

        affected_products = self._scales.touched_by(incoming_df)
        old_scales = Lookup.of(
            self._scales.read(affected_products, load_id - 1).drop(WEIGHT), ["product"]
        )
        warm_up_df = old_scales.attach(incoming_df, "left").where(
            F.col("day") <= F.coalesce("warm_until", "day")
        )
        products_to_refit = self._scales.touched_by(warm_up_df)
        history_df = materialize(self._readings.read(products_to_refit, load_id - 1))
        self._scales.replace(
            products_to_refit,
            compute_warm_up_scales(
                history_df.unionByName(products_to_refit.keys.attach(incoming_df))
            ),
            load_id,
        )
        new_scales = Lookup.of(
            self._scales.read(affected_products, load_id).drop(WEIGHT), ["product"]
        )
        return aggregate_daily_levels(
            history_df.unionByName(incoming_df), new_scales
        ).union(aggregate_daily_levels(negate_weights(history_df), old_scales))


def _filter_positive_sd(scales_df: DataFrame) -> DataFrame:
    return scales_df.where(finite_or_null(F.col("reference_sd")) > 0)


def _sum_by_day(contributions_df: DataFrame) -> DataFrame:
    return contributions_df.groupBy(*_SUBJECT_KEY, "day").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


STREAM_DRIFT_ALARMS_SQL = f"""
WITH {ANALYSIS_CTES}, {MESSAGE_CTES},
frozen AS (SELECT product, reference_mean, reference_sd, NULL::DATE AS warm_until FROM limits WHERE reference_sd > 0),
warmed AS (
    SELECT product, avg(x) OVER so_far, stddev_samp(x) OVER so_far, day
    FROM (SELECT *, assay_result_pct AS x, test_date::DATE AS day FROM readings ANTI JOIN frozen USING (product))
    WHERE {IN_SPEC} AND isfinite(x) WINDOW so_far AS (PARTITION BY product ORDER BY day)
    QUALIFY dense_rank() OVER so_far >= 7 AND min(x) OVER so_far < max(x) OVER so_far),
scales AS (FROM frozen UNION ALL (FROM warmed QUALIFY row_number() OVER (PARTITION BY product ORDER BY day) = 1)),
scores AS (
    SELECT unnest(['product', 'instrument']) AS subject_type, unnest([product, instrument_id]) AS subject,
        test_date::DATE AS day, message_id IS NOT NULL AS live,
        least(greatest((assay_result_pct - reference_mean) / reference_sd, -4), 4) AS z
    FROM (FROM assay_results UNION ALL BY NAME FROM readings) JOIN scales USING (product)
    WHERE warm_until IS NULL OR live AND day > warm_until),
days AS (
    SELECT subject_type, subject, day, avg(z) AS level, avg(live::INT) > 0.5 AS live
    FROM scores WHERE subject IS NOT NULL GROUP BY ALL)
SELECT subject_type, subject, day, count(*) OVER recent AS recent_days, avg(level) OVER recent AS recent_z,
    count(*) OVER baseline AS baseline_days, avg(level) OVER baseline AS baseline_z,
    (recent_z - baseline_z) / (stddev_samp(level) OVER baseline * sqrt(1 / recent_days + 1 / baseline_days))
        AS shift_score,
    if(shift_score > 0, 'up', 'down') AS direction
FROM days
WINDOW timeline AS (PARTITION BY subject_type, subject ORDER BY day),
    recent AS (timeline RANGE 6 PRECEDING), baseline AS (timeline RANGE BETWEEN 96 PRECEDING AND 7 PRECEDING)
QUALIFY live AND recent_days >= 3 AND baseline_days >= 20 AND stddev_samp(level) OVER baseline > 1e-9
    AND abs(shift_score) > 4"""
