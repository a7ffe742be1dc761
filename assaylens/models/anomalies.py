"""Detect batch tests that pass every limit but are outliers among their product's batch tests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylens.functions.clock import hours_between
from assaylens.functions.moments import stable_sd
from assaylens.functions.numeric import FLOAT_TOLERANCE, round_for_report
from assaylens.functions.status import is_flagged
from assaylens.operators.analysis import filter_batch_results
from assaylens.scale.lookup import Lookup
from assaylens.scale.series import Series
from assaylens.scale.workspace import materialize
from assaylens.schema import BATCH_TEST_KEY, RESULT

ASPECTS = ("level", "scatter", "pattern", "timing")
# Minimum number of passing batch tests a product needs for an aspect to be scored.
MINIMUM_PEERS = 10
_SCORE_PLACES = 4


def anomaly_scores(analysed_df: DataFrame) -> DataFrame:
    """Score and rank every passing batch test, most anomalous first.

    Each aspect is converted to a z-score against the product's passing batch tests:

    * level: the mean of the results;
    * scatter: their variance, which detects both unusually close and unusually poor agreement between replicates;
    * pattern: their trend over the replicate number, such as a sample degrading in the tray (needs three results);
    * timing: the log of the last result's arrival delay in hours.

    ``anomaly_score`` is the Euclidean norm of the non-null z-scores, and ``main_reason`` is the aspect with
    the largest absolute z-score.
    """
    passing_df = materialize(
        _aggregate_batch_tests(analysed_df).where(~F.col("flagged"))
    )
    with_baselines_df = Lookup.of(_product_baselines(passing_df), ["product"]).attach(
        passing_df, salt_by=BATCH_TEST_KEY
    )
    z_scores = [
        round_for_report(z, _SCORE_PLACES).alias(f"{aspect}_z")
        for aspect, z in _z_scores().items()
    ]

    abs_z_scores = {aspect: F.zeroifnull(F.abs(f"{aspect}_z")) for aspect in ASPECTS}
    score = round_for_report(
        F.sqrt(sum(abs_z * abs_z for abs_z in abs_z_scores.values())), _SCORE_PLACES
    )
    max_abs_z = F.greatest(*abs_z_scores.values())
    reason = F.coalesce(
        *[
            F.when((abs_z == max_abs_z) & (abs_z > 0), aspect)
            for aspect, abs_z in abs_z_scores.items()
        ]
    )
    scored_df = with_baselines_df.select(
        *BATCH_TEST_KEY, "result_count", *z_scores
    ).withColumns({"anomaly_score": score, "main_reason": reason})
    return (
        Series.of(scored_df, [], [F.desc("anomaly_score"), *BATCH_TEST_KEY])
        .numbered("anomaly_rank", start=1)
        .rows
    )


def _aggregate_batch_tests(analysed_df: DataFrame) -> DataFrame:
    deviation = F.col(RESULT) - F.col("reference_mean")
    replicate = F.col("replicate")
    # Scale the slope to have the same variance as a single result, regardless of the replicate count.
    trend = F.regr_slope(deviation, replicate) * F.sqrt(
        F.regr_sxx(deviation, replicate)
    )
    return (
        filter_batch_results(analysed_df)
        .groupBy(*BATCH_TEST_KEY)
        .agg(
            F.count("*").alias("result_count"),
            F.bool_or(is_flagged()).alias("flagged"),
            F.avg(deviation).alias("level"),
            F.pow(stable_sd(deviation), 2).alias("variance"),
            F.when(F.count("*") > 2, trend).alias("trend"),
            F.log1p(F.abs(F.max(hours_between("test_date", "received_at")))).alias(
                "delay"
            ),
        )
    )


def _product_baselines(batch_tests_df: DataFrame) -> DataFrame:
    def null_if_unreliable(sd: Column, metric_col: str) -> Column:
        return F.when(
            (F.count(metric_col) >= MINIMUM_PEERS) & (sd > FLOAT_TOLERANCE), sd
        )

    degrees_of_freedom = F.col("result_count") - 1
    pooled_sd = F.sqrt(
        F.try_divide(
            F.sum(degrees_of_freedom * F.col("variance")), F.sum(degrees_of_freedom)
        )
    )
    return batch_tests_df.groupBy("product").agg(
        F.avg("level").alias("level_mean"),
        null_if_unreliable(F.stddev_samp("level"), "level").alias("level_sd"),
        null_if_unreliable(pooled_sd, "variance").alias("replicate_sd"),
        F.avg("delay").alias("delay_mean"),
        null_if_unreliable(F.stddev_samp("delay"), "delay").alias("delay_sd"),
    )


def _z_scores() -> dict[str, Column]:
    # The cube root of a variance ratio is approximately normal with this variance (Wilson and Hilferty, 1931).
    cbrt_variance = F.try_divide(F.lit(2 / 9), F.col("result_count") - 1)
    return {
        "level": (F.col("level") - F.col("level_mean")) / F.col("level_sd"),
        "scatter": (
            F.cbrt(F.col("variance") / F.pow("replicate_sd", 2)) - 1 + cbrt_variance
        )
        / F.sqrt(cbrt_variance),
        "pattern": F.col("trend") / F.col("replicate_sd"),
        "timing": (F.col("delay") - F.col("delay_mean")) / F.col("delay_sd"),
    }
