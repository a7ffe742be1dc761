"""Compare iterative algorithms that have no SQL equivalent against single-node brute-force implementations."""

from collections import defaultdict
from datetime import datetime
from math import dist, inf, log
from random import Random

import numpy as np
import pytest
from pytest import approx

from assaylens.jobs.modelling import instrument_effect_model
from assaylens.operators.batch_charts import compute_ewma_chart
from assaylens.plans.drift import mean_shift_segments
from assaylens.plans.failures import linked_oos_cases
from assaylens.plans.laboratory import instrument_clusters
from tests.builders import meets_spec, result, stored_rows, collect_tuples, write_tables


@pytest.fixture(params=["sample", "awkward"])
def case(request, spark, spread_out, sample_dir, awkward_dir):
    """Return the Spark session, data directory and assay result rows for each test dataset."""
    session, data_dir = (
        (spark, sample_dir) if request.param == "sample" else (spread_out, awkward_dir)
    )
    return session, data_dir, stored_rows(data_dir)


def approx_tight(expected):
    return approx(expected, rel=1e-9, abs=1e-9)


def values_by_product(rows) -> dict[str, np.ndarray]:
    groups = defaultdict(list)
    for row in rows:
        groups[row["product"]].append(row["assay_result_pct"])
    return {
        name: np.array(values)
        for name, values in groups.items()
        if name is not None and len(values) > 1
    }


def index_by_first_column(df) -> dict:
    return {key: values for key, *values in collect_tuples(df)}


def reference_trimmed_stats(values):
    inliers, iterations = values, 0
    while True:
        mean, sd = inliers.mean(), inliers.std(ddof=1)
        within_limits = abs(inliers - mean) <= 3 * sd + 1e-9
        if within_limits.all():
            return [
                mean,
                sd,
                len(inliers),
                mean - 3 * sd,
                mean + 3 * sd,
                len(values) - len(inliers),
                iterations,
            ]
        inliers = inliers[within_limits]
        iterations = iterations + 1


def reference_winsorized_stats(values):
    median = np.median(values)
    mad = np.median(abs(values - median))
    mean, sd = median, 1.483 * mad
    for _ in range(20):
        winsorized = np.clip(values, mean - 1.5 * sd, mean + 1.5 * sd)
        mean = winsorized.mean()
        sd = 1.134 * winsorized.std(ddof=1)
    return [len(values), median, mad, mean, sd, mean - 3 * sd, mean + 3 * sd]


def segments(days, means, min_gain):
    def sse(values):
        return ((values - values.mean()) ** 2).sum()

    gains = {
        split: sse(means) - sse(means[:split]) - sse(means[split:])
        for split in range(10, len(days) - 9)
    }
    split = max(gains, key=gains.get, default=None)
    if split is None or gains[split] <= min_gain:
        return [(days[0], days[-1], len(days), approx_tight(means.mean()))]
    return segments(days[:split], means[:split], min_gain) + segments(
        days[split:], means[split:], min_gain
    )


def test_mean_shift_segments_match_reference(case):
    session, data_dir, rows = case
    series = defaultdict(lambda: defaultdict(list))
    for row in filter(meets_spec, rows):
        series[row["product"]][row["test_date"].date()].append(row["assay_result_pct"])
    expected = []
    for product in sorted(series.keys() - {None}):
        days = sorted(series[product])
        means = np.array([np.mean(series[product][day]) for day in days])
        noise_variance = (np.diff(means) ** 2).sum() / max(len(days) - 1, 1) / 2
        product_segments = segments(
            days, means, 3 * noise_variance * log(len(days)) + 1e-9
        )
        expected += [
            (product, segment_no, *segment)
            for segment_no, segment in enumerate(product_segments, start=1)
        ]
    assert max(row[1] for row in expected) > 1
    assert sorted(collect_tuples(mean_shift_segments(session, data_dir))) == expected


def test_mean_shift_segments_break_ties_by_earliest_split(spark, tmp_path):
    daily_means = [99.1] * 12 + [100.1] + [101.1] * 12
    rows = [
        result(mean, test_date=datetime(2024, 1, day))
        for day, mean in enumerate(daily_means, start=1)
    ]
    segments_df = mean_shift_segments(spark, write_tables(tmp_path, assay_results=rows))
    assert sorted(collect_tuples(segments_df, "segment_no", "day_count")) == [
        (1, 12),
        (2, 13),
    ]


def test_linked_oos_cases_match_reference(case):
    session, data_dir, rows = case

    def link_keys(row):
        keys = [
            ("batch", row["product"], row["batch_id"]),
            ("day", row["instrument_id"], row["test_date"].date()),
        ]
        return {key for key in keys if None not in key}

    unvisited, expected = [row for row in rows if not meets_spec(row)], set()
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            member_keys = link_keys(member)
            component += [row for row in unvisited if member_keys & link_keys(row)]
            unvisited = [row for row in unvisited if not member_keys & link_keys(row)]
        sample_ids, dates = [row["sample_id"] for row in component], [
            row["test_date"] for row in component
        ]
        expected |= {
            (sample_id, min(sample_ids), len(sample_ids), min(dates), max(dates))
            for sample_id in sample_ids
        }
    assert sorted(collect_tuples(linked_oos_cases(session, data_dir))) == sorted(
        expected
    )


def assert_ridge_fit(session, data_dir, rows, output_dir):
    training_rows = [
        row
        for row in rows
        if meets_spec(row) and None not in (row["product"], row["instrument_id"])
    ]
    terms = sorted(
        {
            (factor, row[factor])
            for row in training_rows
            for factor in ("product", "instrument_id")
        }
    )
    term_index = {term: index for index, term in enumerate(terms)}
    design = np.zeros((len(training_rows), len(terms)))
    y = np.array([row["assay_result_pct"] for row in training_rows])
    for design_row, row in zip(design, training_rows):
        design_row[
            [
                term_index["product", row["product"]],
                term_index["instrument_id", row["instrument_id"]],
            ]
        ] = 1
    penalty = np.diag([factor == "instrument_id" for factor, _ in terms])
    estimates = (
        np.linalg.solve(design.T @ design + penalty, design.T @ (y - y.mean()))
        + y.mean()
    )

    expected = {"product": {}, "instrument_id": {}}
    for (factor, level), indicator, estimate in zip(terms, design.T, estimates):
        stats = (
            [estimate]
            if factor == "product"
            else [indicator.sum(), y[indicator == 1].mean(), estimate]
        )
        expected[factor][level] = approx(stats, abs=1e-8)
    assert (
        index_by_first_column(instrument_effect_model(session, data_dir, output_dir))
        == expected["instrument_id"]
    )
    assert (
        index_by_first_column(session.read.parquet(f"{output_dir}/product_levels"))
        == expected["product"]
    )


def test_instrument_effects_match_ridge_fit(case, tmp_path):
    assert_ridge_fit(*case, str(tmp_path))


def test_instrument_effects_when_instruments_share_few_or_no_products(spark, tmp_path):
    rng = Random(3)
    pairs = [(f"P{i}", f"I{i + offset}") for i in range(6) for offset in (0, 1)] + [
        ("apart", "alone")
    ]
    rows = [
        result(rng.gauss(100, 2), product=product, instrument_id=instrument)
        for product, instrument in pairs * 9
    ]
    assert_ridge_fit(
        spark, write_tables(tmp_path, assay_results=rows), rows, f"{tmp_path}/out"
    )


def test_instrument_profiles_match_reference_and_clusters_converge(case):
    session, data_dir, rows = case
    product_values = values_by_product(filter(meets_spec, rows))
    baselines = {
        name: (values.mean(), values.std(ddof=1))
        for name, values in product_values.items()
        if np.ptp(values)
    }
    z_scores = defaultdict(list)
    for row in filter(meets_spec, rows):
        if row["product"] in baselines and row["instrument_id"] is not None:
            mean, sd = baselines[row["product"]]
            z_scores[row["instrument_id"]].append((row["assay_result_pct"] - mean) / sd)

    actual = instrument_clusters(session, data_dir).collect()
    assert {row.instrument_id: list(row[1:4]) for row in actual} == {
        name: approx_tight([len(z), np.mean(z), np.std(z, ddof=1)])
        for name, z in z_scores.items()
        if len(z) > 1
    }
    centroids = sorted({(row.centre_mean_z, row.centre_sd_z) for row in actual})
    assert len(centroids) == 3
    for cluster_id, centroid in enumerate(centroids, start=1):
        points = [(row.mean_z, row.sd_z) for row in actual if row.cluster == cluster_id]
        assert np.mean(points, axis=0) == approx_tight(centroid)
        assert all(
            dist(point, centroid) <= dist(point, other) + 1e-3
            for point in points
            for other in centroids
        )


def test_identical_instrument_profiles_share_a_cluster(spark, tmp_path):
    profiles = {
        "I1": (99, 100),
        "I2": (99, 100),
        "I3": (101, 103),
        "I4": (101, 103),
        "too few": (100,),
    }
    rows = [
        result(float(value), instrument_id=name)
        for name, values in profiles.items()
        for value in values
    ]
    clusters_df = instrument_clusters(spark, write_tables(tmp_path, assay_results=rows))
    assert dict(collect_tuples(clusters_df, "instrument_id", "cluster")) == {
        "I1": 1,
        "I2": 1,
        "I3": 2,
        "I4": 2,
    }


def test_clustering_excludes_products_with_infinite_baseline(spark, tmp_path):
    unbounded = [
        result(value, product="open", instrument_id="I-2", spec_upper_pct=inf)
        for value in (100.0, inf)
    ]
    df = instrument_clusters(
        spark,
        write_tables(tmp_path, assay_results=[result(99.0), result(101.0), *unbounded]),
    )
    assert collect_tuples(df, "instrument_id", "cluster") == [("I-1", 1)]


@pytest.mark.parametrize("weight", [0.2, 0.95])
def test_ewma_carries_state_across_blocks(spread_out, weight):
    means_df = spread_out.range(2500).selectExpr(
        "'P' AS product",
        "id AS batch_id",
        "0 AS test_date",
        "100 + sin(id * id) + id / 1000 AS mean_assay_pct",
    )
    values, actual = np.array(
        collect_tuples(
            compute_ewma_chart(means_df, weight).orderBy("position"),
            "mean_assay_pct",
            "ewma",
        )
    ).T
    ewma, expected = values.mean(), []
    for value in values:
        ewma += weight * (value - ewma)
        expected.append(ewma)
    assert len(actual) == 2500
    assert actual == approx(expected, abs=1e-10)
