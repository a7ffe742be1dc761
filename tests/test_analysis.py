"""Tests for control limits, labels, batch summaries and reports, using data that can be checked by hand."""

from datetime import datetime
from math import inf

import pytest
from pytest import approx

from assaylens import Analysis, InvalidInput, analyse
from assaylens.operators.analysis import label, validate_supplied_limits
from assaylens.operators.failures import compute_instrument_context
from assaylens.plans.reports import (
    batch_drift,
    instrument_signal,
    investigation_list,
    status_totals,
)
from tests.builders import make_df, result, collect_tuples, worked_example, write_tables
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def example(spark) -> Analysis:
    return analyse(make_df(spark, worked_example()))


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("example"), assay_results=reversed(worked_example())
    )


def test_limits_are_computed_from_in_spec_results(example):
    limits = {
        product: stats for product, *stats in collect_tuples(example.limits.table)
    }
    assert limits == {
        "P": approx([100.5, 2, 16, 94.5, 106.5]),
        "Q": approx([100, 10, 3, 70, 130]),
    }


def test_every_result_gets_exactly_one_label(example):
    labels = collect_tuples(
        example.analysed, "sample_id", "is_oos", "is_oot", "qc_status"
    )
    assert len(labels) == 21
    assert sorted(row for row in labels if row[1:] != (False, False, "PASS")) == [
        ("B4-2", False, True, "OOT"),
        ("B5-3", True, False, "OOS"),
        ("B6-1", True, False, "OOS"),
    ]


def test_limits_are_unaffected_by_oos_results_and_partitioning(spark, example):
    with_oos_df = make_df(spark, [*worked_example(), result(200.0)]).repartition(5)
    assert_same_rows(
        Analysis.fit(with_oos_df).limits.table.toArrow(), example.limits.table.toArrow()
    )


def test_reanalysis_replaces_existing_labels(example):
    reanalysed_df = Analysis.fit(example.analysed).analysed
    assert_same_rows(
        reanalysed_df.select(example.analysed.columns).toArrow(),
        example.analysed.toArrow(),
    )


def test_identical_results_pass_zero_width_limits(spark):
    analysis = Analysis.fit(make_df(spark, [result(99.1) for _ in range(3)]))
    assert collect_tuples(analysis.limits.table) == [("P", 99.1, 0.0, 3, 99.1, 99.1)]
    assert collect_tuples(analysis.analysed, "qc_status") == [("PASS",)] * 3


def test_products_without_limits_are_reported_and_retained_in_all_labelled(spark):
    no_baseline_rows = [
        result(product="one"),
        result(50.0, product="none"),
        result(product=None),
        result(product=None),
    ]
    analysis = Analysis.fit(make_df(spark, worked_example() + no_baseline_rows))
    assert set(collect_tuples(analysis.products_left_out)) == {
        ("one", 1, 1),
        ("none", 1, 0),
        (None, 2, 2),
    }
    assert analysis.analysed.count() == 21
    no_limits_df = analysis.all_labelled.where("reference_n IS NULL")
    assert set(collect_tuples(no_limits_df, "product", "qc_status")) == {
        ("one", "PASS"),
        ("none", "OOS"),
        (None, "PASS"),
    }


def test_strict_mode_rejects_single_result_baseline_but_allows_empty_baseline(spark):
    analyse(make_df(spark, [result(50.0), result(product=None)]), strict=True)
    with pytest.raises(InvalidInput, match="'P'") as exc_info:
        analyse(make_df(spark, [result(50.0), result()]), strict=True)
    assert exc_info.value.rule == "thin_baseline"


def test_strict_mode_rejects_infinite_baseline(spark):
    with pytest.raises(InvalidInput, match="no SD"):
        analyse(
            make_df(spark, [result(), result(), result(inf, spec_upper_pct=inf)]),
            strict=True,
        )


def test_infinite_oos_result_affects_only_its_neighbours_means(spark):
    values_by_day = {1: (inf, 50.0, 100.0), 5: (60.0, 102.0)}
    rows = [
        result(value, test_date=datetime(2024, 3, day))
        for day, values in values_by_day.items()
        for value in values
    ]
    context_df = compute_instrument_context(make_df(spark, rows)).orderBy("sample_id")
    assert collect_tuples(context_df, "neighbour_mean_pct") == [
        (75.0,),
        (inf,),
        (102.0,),
    ]


def test_batch_summary_uses_worst_status_per_batch_and_timestamp(spark):
    noon = datetime(2024, 3, 4, 12)
    extra_rows = [
        result(111.0, batch_id="B4", test_date=datetime(2024, 3, 4)),
        result(batch_id="B4", test_date=noon),
        result(batch_id=None),
    ]
    summary_df = Analysis.fit(
        make_df(spark, worked_example() + extra_rows)
    ).batch_summary
    assert summary_df.count() == 8
    batch_tests_df = summary_df.where("batch_id = 'B4'").orderBy("test_date")
    assert collect_tuples(
        batch_tests_df, "result_count", "oos_count", "oot_count", "batch_status"
    ) == [
        (4, 1, 1, "OOS"),
        (1, 0, 0, "PASS"),
    ]


def test_supplied_limits_are_inclusive_and_must_be_unique(spark):
    limits_df = spark.sql(
        "SELECT 'P' AS product, 99D AS control_lower_3sd, 101D AS control_upper_3sd"
    )
    results_df = make_df(
        spark, [result(value) for value in (99.0, 101.0, 101.001, 110.0, 110.001)]
    )
    labelled_df = label(results_df, validate_supplied_limits(limits_df)).orderBy(
        "assay_result_pct"
    )
    assert [status for (status,) in collect_tuples(labelled_df, "qc_status")] == [
        "PASS",
        "PASS",
        "OOT",
        "OOT",
        "OOS",
    ]
    with pytest.raises(InvalidInput, match="more than once"):
        validate_supplied_limits(limits_df.union(limits_df))


def test_investigations_are_sorted_oldest_first(spark, example_dir):
    investigations = collect_tuples(
        investigation_list(spark, example_dir), "batch_id", "batch_status", "date_rank"
    )
    assert investigations == [("B4", "OOT", 1), ("B5", "OOS", 2), ("B6", "OOS", 3)]


def test_drift_is_sorted_by_product_and_date(spark, example_dir):
    changes = [
        change
        for (change,) in collect_tuples(
            batch_drift(spark, example_dir), "change_from_previous"
        )
    ]
    assert changes == [None, 0.0, 0.0, 2.667, 1.0, -7.333, None]


def test_tied_instruments_share_a_rank_and_are_sorted_by_name(spark, example_dir):
    assert collect_tuples(instrument_signal(spark, example_dir)) == [
        ("I-1", 7, 97.0, 1, 1),
        ("I-2", 7, 101.143, 1, 1),
        ("I-3", 7, 103.0, 1, 1),
    ]


def test_status_totals_are_sorted_by_count_descending(spark, example_dir):
    assert collect_tuples(status_totals(spark, example_dir)) == [
        ("PASS", 18, 4, 1, 21, 7),
        ("OOS", 2, 2, 2, 21, 7),
        ("OOT", 1, 1, 3, 21, 7),
    ]
