"""Predict the probability that a planned test is out of specification, using only earlier results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylens.functions.clock import day_of, timestamp_literal
from assaylens.functions.numeric import integer_divide
from assaylens.functions.status import out_of_spec
from assaylens.models.classifier import Classifier
from assaylens.operators.analysis import filter_batch_results
from assaylens.scale.lookup import Lookup, compute_task_count
from assaylens.scale.series import Series
from assaylens.scale.workspace import materialize

# Entity columns to compute failure rates for, with the lookback windows (in days) that capture recent increases.
LOOKBACK_DAYS = {"product": (90, 14), "instrument_id": (14, 2), "analyst_id": (30,)}
# Pseudo-count for smoothing failure rates: the prior rate has the weight of this many results.
_PRIOR_RESULTS = 30

FEATURES = (
    *(f"{entity_col}_ever" for entity_col in LOOKBACK_DAYS),
    *(
        f"{entity_col}_last_{days}"
        for entity_col, lookbacks in LOOKBACK_DAYS.items()
        for days in lookbacks
    ),
    "batch_failed_before",
)


def risk_features(results: DataFrame, cutoff: str) -> DataFrame:
    """Return the model features, ``is_oos`` and ``is_training`` (tested before ``cutoff``) for each result.

    Features of non-training rows use only results with an earlier test date.
    """
    labelled = results.withColumns(
        {
            "day": day_of(),
            "is_oos": out_of_spec(),
            "is_training": F.col("test_date") < timestamp_literal(cutoff),
        }
    )
    is_training = F.col("is_training")
    training_failures, training_count, row_count = labelled.agg(
        F.count_if(is_training & F.col("is_oos")), F.count_if(is_training), F.count("*")
    ).first()
    overall_rate = (training_failures + 1) / (training_count + 2)
    block_count = compute_task_count(labelled, row_count)
    with_blocks = _assign_date_blocks(labelled, row_count // block_count + 1)

    batch_keys = ["product", "batch_id"]
    first_failures = (
        filter_batch_results(labelled)
        .where("is_oos")
        .groupBy(*batch_keys)
        .agg(F.min("test_date").alias("failed_at"))
    )
    failed_before = F.when(F.col("failed_at") < F.col("test_date"), 1.0).otherwise(0.0)
    features = (
        Lookup.of(first_failures, batch_keys)
        .attach(with_blocks, "left", keys_as_in=labelled, few_match=True)
        .withColumn("batch_failed_before", failed_before)
        .select(
            "block",
            "day",
            *LOOKBACK_DAYS,
            "sample_id",
            "is_oos",
            "is_training",
            "batch_failed_before",
        )
        .repartitionById(block_count, "block")
    )
    # History tables grow with the input, so they are not broadcast. Co-partition by block to avoid reshuffling features.
    for entity_col, lookbacks in LOOKBACK_DAYS.items():
        history = _historical_log_odds(with_blocks, entity_col, lookbacks, overall_rate)
        key_aliases = {"block": "_block", "day": "_day", entity_col: "_subject"}
        copartitioned = (
            history.withColumnsRenamed(key_aliases)
            .repartitionById(block_count, "_block")
            .hint("shuffle_hash")
        )
        join_condition = F.expr(
            f"block = _block AND day <=> _day AND {entity_col} <=> _subject"
        )
        features = features.join(copartitioned, join_condition).drop(
            *key_aliases.values()
        )
    return materialize(features.select("sample_id", "is_oos", "is_training", *FEATURES))


def _assign_date_blocks(results: DataFrame, block_size: int) -> DataFrame:
    """Add ``block``, a date-ordered bucket of about ``block_size`` rows. High-volume days span several blocks."""
    daily_counts = results.groupBy(F.col("day").alias("_day")).agg(
        F.count("*").alias("_size")
    )
    cumulative = Series.of(daily_counts, [], ["_day"]).running_totals(
        {"_before": F.col("_size")}, include_current=False
    )
    # One row per calendar day, so the broadcast stays small.
    day_offsets = materialize(cumulative.rows)
    position = F.col("_before") + F.pmod(F.xxhash64("sample_id"), F.col("_size"))
    joined = results.join(
        F.broadcast(day_offsets), F.col("day").eqNullSafe(F.col("_day"))
    )
    return joined.withColumn(
        "block", integer_divide(position, block_size).cast("int")
    ).drop(*day_offsets.columns)


def _historical_log_odds(
    results: DataFrame, entity_col: str, lookbacks: tuple[int, ...], overall_rate: float
) -> DataFrame:
    """Compute smoothed log odds of failure per entity and day, over all earlier days and each lookback window.

    Returns one row for each block that contains results for that entity and day.
    """
    keys = [entity_col, "day", "block"]
    daily_counts = results.groupBy(*keys).agg(
        F.count("*").alias("results"), F.count_if("is_oos").alias("failures")
    )
    # An entity has at most one row per calendar day plus one per block, so window partitions stay small.
    window = Window.partitionBy(entity_col).orderBy(F.unix_date("day"))

    def smoothed_rate(start: int, prior: Column) -> Column:
        frame = window.rangeBetween(start, -1)
        failure_count, result_count = (
            F.zeroifnull(F.sum(name).over(frame)) for name in ("failures", "results")
        )
        return (failure_count + _PRIOR_RESULTS * prior) / (
            result_count + _PRIOR_RESULTS
        )

    all_time_rate = smoothed_rate(Window.unboundedPreceding, F.lit(overall_rate))
    rates = {
        "ever": all_time_rate,
        **{f"last_{days}": smoothed_rate(-days, all_time_rate) for days in lookbacks},
    }
    return daily_counts.select(
        *keys,
        *[
            F.log(rate / (1 - rate)).alias(f"{entity_col}_{name}")
            for name, rate in rates.items()
        ],
    )


def fit_risk(features: DataFrame) -> Classifier:
    """Fit the failure classifier on the training rows of :func:`risk_features`."""
    return Classifier.fit(
        features.where("is_training"), F.col("is_oos").cast("string"), FEATURES
    )


def score_risk(features: DataFrame, model: Classifier) -> DataFrame:
    """Return the predicted ``risk`` and actual outcome of each non-training row."""
    scored = model.with_probabilities(features.where(~F.col("is_training")))
    risk = F.coalesce(F.try_element_at("probabilities", F.lit("true")), F.lit(0.0))
    return scored.select("sample_id", "is_oos", risk.alias("risk"))
