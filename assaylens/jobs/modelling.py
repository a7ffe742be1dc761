"""Jobs that fit a model, save it and compute their output from the saved model."""

from pyspark.sql import DataFrame, SparkSession

from assaylens.models.classifier import Classifier
from assaylens.models.failure_risk import fit_risk, risk_features, score_risk
from assaylens.models.instrument_effects import fit_instrument_effects
from assaylens.models.root_cause import (
    MAX_TRAINING_ROWS,
    case_features,
    fit_causes,
    suggest_causes,
)
from assaylens.operators.analysis import Analysis
from assaylens.scale.workspace import resolve_output_folder, run_concurrently
from assaylens.schema import DEFAULT_CUTOFF
from assaylens.sources.tables import read_results, read_table, replace_table


def instrument_effect_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Jointly fit product levels and instrument offsets, and return each instrument's adjusted mean."""
    folder = resolve_output_folder(spark, output_dir, "instrument-effects")
    model = fit_instrument_effects(read_results(spark, data_dir))
    offsets_df, _ = run_concurrently(
        spark,
        lambda: replace_table(model.offsets, f"{folder}/instrument_offsets"),
        lambda: replace_table(model.levels, f"{folder}/product_levels"),
    )
    return offsets_df.drop("offset_pct")


def oos_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a failure risk model on tests before ``cutoff`` and score the later tests."""
    model_path = (
        f"{resolve_output_folder(spark, output_dir, 'failure-risk')}/risk_model"
    )
    features_df = risk_features(read_results(spark, data_dir), cutoff)
    fit_risk(features_df).save(spark, model_path)
    return score_risk(features_df, Classifier.load(spark, model_path))


def root_cause_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train on investigations closed before ``cutoff`` and predict a root cause for each remaining investigation.

    The model is fitted on a sample of at most ``max_training_rows`` closed investigations.
    """
    model_path = (
        f"{resolve_output_folder(spark, output_dir, 'root-cause')}/root_cause_model"
    )
    labelled_df = Analysis.fit(read_results(spark, data_dir)).all_labelled
    features_df = case_features(
        labelled_df, read_table(spark, data_dir, "investigations")
    )
    fit_causes(features_df, cutoff, max_training_rows).save(spark, model_path)
    return suggest_causes(features_df, Classifier.load(spark, model_path), cutoff)
