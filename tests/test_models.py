"""Models outperform simple baselines on held-out data, without target leakage."""

from collections import Counter
from datetime import date, datetime
from random import Random

import numpy as np
import pandas as pd
import pytest

from assaylens.jobs.modelling import oos_risk_model, root_cause_classifier
from assaylens.models.classifier import Classifier
from assaylens.plans.drift import batch_anomaly_scores, batch_mean_forecast
from assaylens.plans.failures import excess_failure_patterns
from tests.builders import meets_spec, result, stored_rows, collect_tuples, write_tables

CUTOFF = datetime(2024, 7, 1)
LATER_CUTOFF = datetime(2024, 10, 1)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_risk_model_auc_beats_product_failure_rate_baseline(spark, sample_dir):
    results_pdf = pd.DataFrame(
        [{**row, "failed": not meets_spec(row)} for row in stored_rows(sample_dir)]
    )
    training = results_pdf[results_pdf.test_date < CUTOFF]
    held_out = results_pdf[results_pdf.test_date >= CUTOFF]
    scored = held_out.merge(
        oos_risk_model(spark, sample_dir).toPandas(), how="outer", validate="1:1"
    )
    baseline_risk = (
        scored["product"]
        .map(training.groupby("product").failed.mean())
        .fillna(training.failed.mean())
    )

    assert scored.is_oos.equals(scored.failed)
    assert scored.risk.between(0, 1).all()
    assert 0.5 < scored.risk.mean() / training.failed.mean() < 2
    assert area_under_roc(scored.failed, scored.risk) > area_under_roc(
        scored.failed, baseline_risk
    )


def replace_results_after(rows, start, value):
    """Overwrite all results from the first "HOT" test at or after `start`; return the rows and that timestamp."""
    boundary = min(
        row["test_date"]
        for row in rows
        if row["test_date"] >= start and row["product"] == "HOT"
    )
    return [
        {**row, "assay_result_pct": value} if row["test_date"] >= boundary else row
        for row in rows
    ], boundary


def test_risk_ignores_own_simultaneous_and_future_results(spark, awkward_dir, tmp_path):
    rows, boundary = replace_results_after(stored_rows(awkward_dir), LATER_CUTOFF, 0.0)
    unaffected_ids = [
        row["sample_id"] for row in rows if CUTOFF <= row["test_date"] <= boundary
    ]
    before, after = (
        dict(collect_tuples(oos_risk_model(spark, path), "sample_id", "risk"))
        for path in (awkward_dir, write_tables(tmp_path, assay_results=rows))
    )
    assert all(0 < risk < 1 for risk in before.values())
    assert [before[sample_id] for sample_id in unaffected_ids] == [
        after[sample_id] for sample_id in unaffected_ids
    ]
    assert before != after


@pytest.mark.parametrize(("history", "risk"), [([], 0.0), ([100.0], 0.0), ([0.0], 1.0)])
def test_risk_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, history, risk
):
    rows = [
        *map(result, history),
        result(test_date=LATER_CUTOFF, product=None, instrument_id=None),
    ]
    assert collect_tuples(
        oos_risk_model(spark, write_tables(tmp_path, assay_results=rows)), "risk"
    ) == [(risk,)]


def test_forecasts_beat_historical_mean_baseline(spark, sample_dir):
    results_pdf = pd.DataFrame(filter(meets_spec, stored_rows(sample_dir)))
    batch_means = results_pdf.groupby(
        ["product", "batch_id", "test_date"], as_index=False
    ).assay_result_pct.mean()
    product_means = (
        batch_means[batch_means.test_date < CUTOFF]
        .groupby("product")
        .assay_result_pct.mean()
    )
    held_out = batch_means[
        (batch_means.test_date >= CUTOFF)
        & batch_means["product"].isin(product_means.index)
    ]
    scored = held_out.merge(
        batch_mean_forecast(spark, sample_dir).toPandas(), how="outer", validate="1:1"
    )

    assert np.allclose(scored.mean_assay_pct, scored.assay_result_pct)
    assert np.isfinite(scored.forecast_pct).all()
    baseline_mae = (
        (scored.mean_assay_pct - scored["product"].map(product_means)).abs().mean()
    )
    assert (
        scored.mean_assay_pct - scored.forecast_pct
    ).abs().mean() < 0.95 * baseline_mae


def test_forecasts_ignore_simultaneous_and_future_results(spark, awkward_dir, tmp_path):
    in_spec = list(filter(meets_spec, stored_rows(awkward_dir)))
    rows, boundary = replace_results_after(in_spec, LATER_CUTOFF, 99.0)
    before, after = (
        {
            row[:3]: row.forecast_pct
            for row in batch_mean_forecast(spark, path).collect()
            if row.test_date <= boundary
        }
        for path in (awkward_dir, write_tables(tmp_path, assay_results=rows))
    )
    assert before and after == pytest.approx(before, rel=1e-12)


def test_root_cause_classifier_beats_majority_class_baseline(spark, sample_dir):
    sample_ids = {row["sample_id"] for row in stored_rows(sample_dir)}
    cases = [
        case
        for case in stored_rows(sample_dir, "investigations")
        if case["sample_id"] in sample_ids
    ]
    closed = [
        case for case in cases if case["closed_at"] and case["closed_at"] < CUTOFF
    ]
    cause_counts = Counter(case["root_cause"] for case in closed if case["root_cause"])
    actual = root_cause_classifier(spark, sample_dir).collect()

    assert sorted(row[:3] for row in actual) == sorted(
        tuple(case.values())[:3] for case in cases if case not in closed
    )
    assert all(
        row.predicted_cause in cause_counts
        and 1 / len(cause_counts) <= row.confidence <= 1
        for row in actual
    )
    labelled = [row for row in actual if row.root_cause]
    baseline_accuracy = np.mean(
        [row.root_cause == cause_counts.most_common(1)[0][0] for row in labelled]
    )
    assert (
        np.mean([row.root_cause == row.predicted_cause for row in labelled])
        > baseline_accuracy + 0.15
    )


def test_root_cause_predictions_ignore_held_out_labels(spark, awkward_dir, tmp_path):
    def is_open(case):
        return case["closed_at"] is None or case["closed_at"] >= CUTOFF

    def predict_causes(name, cases):
        data_dir = write_tables(
            tmp_path / name,
            assay_results=stored_rows(awkward_dir),
            investigations=cases,
        )
        return sorted(
            collect_tuples(
                root_cause_classifier(spark, data_dir),
                "investigation_id",
                "predicted_cause",
                "confidence",
            )
        )

    cases = stored_rows(awkward_dir, "investigations")
    masked_cases = [
        {**case, "root_cause": "other", "closed_at": None} if is_open(case) else case
        for case in cases
    ]
    assert predict_causes("hidden", masked_cases) == predict_causes("given", cases)
    assert {row[1:] for row in predict_causes("untrained", filter(is_open, cases))} == {
        (None, None)
    }


def test_each_injected_anomaly_type_ranks_above_normal_batches(spark, tmp_path):
    rng = Random(5)
    normal_batches = {
        f"B{i}": [rng.gauss(100, 0.3) for _ in range(6)] for i in range(300)
    }
    anomalous_batches = {
        "level": [100.5, 100.85, 100.6, 100.8, 100.85, 100.45],
        "scatter": [100.0] * 6,
        "pattern": [99.2, 99.5, 99.8, 100.2, 100.5, 100.8],
        "timing": normal_batches["B0"],
    }
    rows = [
        result(
            value,
            batch_id=batch,
            replicate=replicate,
            received_at=datetime(2024, 9 if batch == "timing" else 3, 2),
        )
        for batch, values in {**normal_batches, **anomalous_batches}.items()
        for replicate, value in enumerate(values, start=1)
    ]
    top_df = batch_anomaly_scores(
        spark, write_tables(tmp_path, assay_results=rows)
    ).where("anomaly_rank <= 4")
    assert dict(collect_tuples(top_df, "batch_id", "main_reason")) == {
        reason: reason for reason in anomalous_batches
    }


def test_detects_only_injected_failure_patterns(spark, tmp_path):
    rng, rows = Random(11), []
    for _ in range(12_000):
        row = result(
            product=rng.choice(["P1", "P2", "P3", "P4", None]),
            instrument_id=rng.choice(["I1", "I2", "I3", "I4", "I5", None]),
            analyst_id=rng.choice(["A1", "A2", "A3", "A4"]),
            test_date=datetime(2024, rng.randint(1, 6), 15),
        )
        row["bad_month"] = (row["instrument_id"], row["test_date"].month) == ("I2", 3)
        row["bad_pair"] = (row["product"], row["analyst_id"]) == (
            "P1",
            "A4",
        ) and not row["bad_month"]
        if rng.random() < (
            0.6 if row["bad_month"] else 0.2 if row["bad_pair"] else 0.02
        ):
            row["assay_result_pct"] = 0.0
        rows.append(row)

    def count_rows_and_failures(pattern):
        return sum(row[pattern] for row in rows), sum(
            row[pattern] and not meets_spec(row) for row in rows
        )

    patterns_df = excess_failure_patterns(
        spark, write_tables(tmp_path, assay_results=rows)
    )
    assert [row[:7] for row in collect_tuples(patterns_df)] == [
        (1, None, "I2", None, date(2024, 3, 1), *count_rows_and_failures("bad_month")),
        (2, "P1", None, "A4", None, *count_rows_and_failures("bad_pair")),
    ]


def test_three_condition_failure_pattern_ranks_first_with_all_conditions(
    spark, tmp_path
):
    rng, rows = Random(12), []
    for _ in range(12_000):
        product, instrument, month = (rng.randint(1, 5) for _ in range(3))
        failed = rng.random() < (
            0.9 if (product, instrument, month) == (1, 2, 3) else 0.02
        )
        dimensions = {
            "product": f"P{product}",
            "instrument_id": f"I{instrument}",
            "analyst_id": rng.choice("ABCD"),
        }
        rows.append(
            result(
                0.0 if failed else 100.0,
                test_date=datetime(2024, month, 15),
                **dimensions,
            )
        )
    patterns_df = excess_failure_patterns(
        spark, write_tables(tmp_path, assay_results=rows)
    )
    assert [row[:5] for row in collect_tuples(patterns_df)] == [
        (1, "P1", "I2", None, date(2024, 3, 1))
    ]


def test_root_cause_classifier_scores_every_open_case_with_hundreds_of_classes(
    spark, tmp_path
):
    rows = [result(90 + i / 20) for i in range(210)]
    closed_at = datetime(2024, 1, 1)
    cases = [
        {
            **row,
            "investigation_id": i,
            "root_cause": f'"{i}"',
            "closed_at": closed_at if i < 201 else None,
        }
        for i, row in enumerate(rows)
    ]
    data_dir = write_tables(tmp_path, assay_results=rows, investigations=cases)
    predictions_df = root_cause_classifier(spark, data_dir, data_dir)
    assert sorted(collect_tuples(predictions_df.dropna(), "investigation_id")) == [
        (i,) for i in range(201, 210)
    ]
    assert len(Classifier.load(spark, f"{tmp_path}/root_cause_model").weights) == 201
