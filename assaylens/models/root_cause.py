"""Predict the root cause of a suspect result with a classifier trained on closed investigations.

The features mirror an investigator's checks. The same deviation in the batch's other replicates indicates
a product issue. The same deviation in other batches on that instrument indicates an instrument issue.
An isolated deviation indicates a sample preparation issue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylens.functions.clock import day_of, timestamp_literal
from assaylens.models.classifier import Classifier
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize
from assaylens.schema import BATCH_TEST_KEY, RESULT

FEATURES = (
    "deviation",
    "is_low",
    "batch_agrees",
    "batch_agrees_elsewhere",
    "instrument_agrees",
)
MAX_TRAINING_ROWS = 100_000

# Clip z-scores to this magnitude so that a single outlier cannot dominate its peer group.
_MAX_Z_SCORE = 6.0
_PEER_GROUP_KEYS = {
    "batch": BATCH_TEST_KEY,
    "instrument": ("instrument_id", "day"),
    "both": (*BATCH_TEST_KEY, "instrument_id"),
}


def case_features(all_labelled: DataFrame, investigations: DataFrame) -> DataFrame:
    """Return the investigations that match a stored sample, with the model features added."""
    z = F.try_divide(F.col(RESULT) - F.col("reference_mean"), F.col("reference_sd"))
    clipped_z = F.least(
        F.greatest(F.coalesce(z, F.lit(0.0)), F.lit(-_MAX_Z_SCORE)), F.lit(_MAX_Z_SCORE)
    )
    scores = all_labelled.select(
        "sample_id",
        *BATCH_TEST_KEY,
        "instrument_id",
        day_of().alias("day"),
        clipped_z.alias("z"),
    )
    investigated_ids = Lookup.of(
        investigations.select("sample_id").distinct(), ["sample_id"]
    )
    investigated_scores = materialize(investigated_ids.attach(scores, "semi"))

    with_peer_totals = investigated_scores
    for peer_group, keys in _PEER_GROUP_KEYS.items():
        investigated_groups = Lookup.of(
            investigated_scores.select(*keys).distinct(), keys
        )
        totals = (
            investigated_groups.attach(scores, "semi")
            .groupBy(*keys)
            .agg(
                F.count("*").alias(f"{peer_group}_n"),
                F.sum("z").alias(f"{peer_group}_z"),
            )
        )
        with_peer_totals = Lookup.of(totals, keys).attach(
            with_peer_totals, "left", keys_as_in=investigated_scores
        )

    sample_totals = (F.lit(1), F.col("z"))
    batch_instrument_totals = (
        F.coalesce("both_n", F.lit(1)),
        F.coalesce("both_z", "z"),
    )
    features = with_peer_totals.select(
        "sample_id",
        F.abs("z").alias("deviation"),
        (F.col("z") < 0).cast("double").alias("is_low"),
        _peer_agreement("batch", *sample_totals).alias("batch_agrees"),
        _peer_agreement("batch", *batch_instrument_totals).alias(
            "batch_agrees_elsewhere"
        ),
        _peer_agreement("instrument", *batch_instrument_totals).alias(
            "instrument_agrees"
        ),
    )
    return Lookup.of(features, ["sample_id"]).attach(
        investigations, salt_by=["investigation_id"]
    )


def _peer_agreement(peer_group: str, excluded_n: Column, excluded_z: Column) -> Column:
    """Return the mean z-score of the non-excluded peers times the sign of the sample's, or 0 if there are none."""
    peer_mean = F.try_divide(
        F.col(f"{peer_group}_z") - excluded_z, F.col(f"{peer_group}_n") - excluded_n
    )
    return F.coalesce(F.signum("z") * peer_mean, F.lit(0.0))


def _closed_before(cutoff: str) -> Column:
    return F.coalesce(F.col("closed_at") < timestamp_literal(cutoff), F.lit(False))


def fit_causes(
    cases: DataFrame, cutoff: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> Classifier:
    """Fit a classifier on cases closed with a root cause before ``cutoff``, with any number of distinct causes.

    If more than ``max_training_rows`` cases qualify, a reproducible random sample of that size is used.
    """
    labelled_cases = cases.where(_closed_before(cutoff)).dropna(subset="root_cause")
    sample = labelled_cases.orderBy(
        F.xxhash64("investigation_id"), "investigation_id"
    ).limit(max_training_rows)
    return Classifier.fit(
        materialize(sample.select("root_cause", *FEATURES)),
        F.col("root_cause"),
        FEATURES,
    )


def suggest_causes(cases: DataFrame, model: Classifier, cutoff: str) -> DataFrame:
    """Return the most likely cause and its probability for each case not closed before ``cutoff``."""
    candidates = F.transform(
        F.map_entries("probabilities"), lambda entry: F.struct(entry.value, entry.key)
    )
    top_prediction = F.array_max(candidates).cast(
        "struct<confidence: double, predicted_cause: string>"
    )
    return (
        model.with_probabilities(cases.where(~_closed_before(cutoff)))
        .withColumn("likeliest", top_prediction)
        .select(
            "investigation_id",
            "sample_id",
            "root_cause",
            "likeliest.predicted_cause",
            "likeliest.confidence",
        )
    )
