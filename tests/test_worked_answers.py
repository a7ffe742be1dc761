"""Tests of query boundary conditions and ties against hand-calculated expected values."""

from datetime import date, datetime, timedelta
from math import inf

import pytest
from pytest import approx

from assaylens.jobs.modelling import instrument_effect_model
from assaylens.operators.data_quality import LATE_AFTER_HOURS
from assaylens.plans import (
    data_quality,
    drift,
    failures,
    laboratory,
    process_control,
    trends,
)
from tests.builders import result, collect_tuples, write_tables

START = datetime(2024, 1, 1)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on the given rows and collects the selected columns in sorted order."""

    def run_query(query, results, columns, **other_tables):
        output_df = query(
            spark, write_tables(tmp_path, assay_results=results, **other_tables)
        )
        return collect_tuples(output_df.orderBy(*columns.split()), *columns.split())

    return run_query


def result_on_day(day: float, value: float = 100.0, **overrides) -> dict:
    return result(float(value), test_date=START + timedelta(days=day), **overrides)


def daily_results(values, **overrides) -> list[dict]:
    """Build one result per day, using the zero-padded day offset as the sample ID."""
    return [
        result_on_day(day, value, sample_id=f"{day:02d}", **overrides)
        for day, value in enumerate(values)
    ]


def test_run_rules_require_full_windows_and_reset_on_tie_or_value_at_mean(answer):
    # The in-spec results have mean 100 and an SD of 1.56. Day 8 equals the mean, and day 6 ties with day 5.
    values = [
        100.1,
        100.2,
        100.3,
        100.4,
        100.5,
        100.6,
        100.6,
        100.3,
        100,
        101,
        102,
        101,
        96.5,
        96.5,
        80,
        80,
    ]
    assert answer(
        process_control.run_rule_signals,
        daily_results(values),
        "sample_id rule direction",
    ) == [
        ("05", "six_trending", "up"),
        ("07", "eight_one_side", "up"),
        ("13", "two_of_three", "down"),
        ("14", "two_of_three", "down"),
        ("15", "four_of_five", "down"),
        ("15", "two_of_three", "down"),
    ]


def test_cusum_is_floored_at_zero_and_not_reset_after_signal(answer):
    # The centre is 100 and sigma is 2 / 5 / 1.128, so a sum above 1.773 signals. The OOS result is excluded.
    increment = 1 - 0.2 / 1.128
    decrement = 1 + 0.2 / 1.128
    rows = daily_results([99, 99, 99, 101, 101, 101, 0])
    actual = answer(
        process_control.batch_mean_cusum,
        rows,
        "test_date cusum_high cusum_low is_signal",
    )
    _, high, low, signals = zip(*actual)
    assert high == approx([0, 0, 0, increment, 2 * increment, 3 * increment])
    assert low == approx(
        [
            increment,
            2 * increment,
            3 * increment,
            3 * increment - decrement,
            3 * increment - 2 * decrement,
            0,
        ]
    )
    assert signals == (False, False, True, False, False, True)


def test_control_chart_breaks_timestamp_ties_by_batch_id_and_does_not_signal_at_limit(
    answer,
):
    rows = [
        result_on_day(0, value, batch_id=batch_id)
        for batch_id, value in zip("ADBC", (100, 112, 100, 100))
    ]
    rows += [result_on_day(day, 99.1, product="flat") for day in (0, 1)] + [
        result_on_day(0, product="single")
    ]
    columns = "product batch_id moving_range centre upper_limit is_signal"
    upper_limit = approx(103 + 3 * 4 / 1.128)
    assert answer(process_control.batch_mean_control_chart, rows, columns) == [
        ("P", "A", None, 103, upper_limit, False),
        ("P", "B", 0, 103, upper_limit, False),
        ("P", "C", 0, 103, upper_limit, False),
        ("P", "D", 12, 103, upper_limit, False),
        ("flat", "B1", None, 99.1, 99.1, False),
        ("flat", "B1", 0, 99.1, 99.1, False),
    ]


def test_between_batch_variance_adjusts_for_group_size_and_is_non_negative(answer):
    tests = {
        "uneven": [(99, 101), (104, 105, 106)],
        "noisy": [(98, 102), (98, 102)],
        "flat": [(99, 99), (99,)],
    }
    rows = [
        result_on_day(day, value, product=product)
        for product in tests
        for day, values in enumerate(tests[product])
        for value in values
    ]
    # For "uneven", the between-group mean square is 30 and the effective group size is 2.4.
    between_variance = (30 - 4 / 3) / 2.4
    assert answer(
        trends.variance_components,
        rows,
        "product within_variance between_variance between_share",
    ) == [
        ("flat", 0, 0, None),
        ("noisy", 8, 0, 0),
        (
            "uneven",
            approx(4 / 3),
            approx(between_variance),
            approx(between_variance / (between_variance + 4 / 3)),
        ),
    ]


def test_process_capability_includes_oos_results_and_uses_only_finite_limits(answer):
    rows = [result(value) for value in (111.0, 113.0, 115.0)]
    rows += [result(value, spec_upper_pct=inf) for value in (98.0, 99.0, 100.0)]
    rows += [result(99.1, spec_upper_pct=120.0) for _ in range(3)] + [
        result(spec_upper_pct=130.0)
    ]
    assert answer(
        trends.process_capability, rows, "spec_upper_pct sd_assay_pct pp ppk"
    ) == [
        (110, 2, approx(20 / 12), -0.5),
        (120, 0, None, None),
        (inf, 1, None, 3),
    ]


def test_cube_distinguishes_null_instrument_from_subtotal_and_counts_distinct_batches(
    answer,
):
    rows = [
        result_on_day(90.99, instrument_id=None),
        result_on_day(91),
        result_on_day(91, 0, batch_id=None),
        result_on_day(91, product="left out"),
    ]
    columns = "rolled_up instrument_id quarter result_count batch_count flag_rate_pct"
    actual = answer(trends.flag_rate_cube, rows, columns)
    assert len(actual) == 14
    assert [row for row in actual if row[0] >= 5] == [
        (5, None, None, 1, 1, 0),
        (5, "I-1", None, 2, 1, 50),
        (6, None, date(2024, 1, 1), 1, 1, 0),
        (6, None, date(2024, 4, 1), 2, 1, 50),
        (7, None, None, 3, 1, approx(100 / 3)),
    ]


def test_spec_history_breaks_ties_by_smaller_limit_and_starts_new_period_on_revert(
    answer,
):
    upper_limit_by_day = {0: 110.0, 9: inf, 9.5: 110.0, 10: inf, 11: 110.0}
    rows = [
        result_on_day(day, spec_upper_pct=upper_limit)
        for day, upper_limit in upper_limit_by_day.items()
    ]
    columns = "period_no spec_upper_pct last_day result_count other_spec_count"
    assert answer(trends.spec_change_history, rows, columns) == [
        (1, 110, date(2024, 1, 10), 3, 1),
        (2, inf, date(2024, 1, 11), 1, 0),
        (3, 110, date(2024, 1, 12), 1, 0),
    ]


def test_retest_can_be_same_day_but_must_match_product(answer):
    rows = [
        result_on_day(0, 80),
        result_on_day(0.25, 80),
        result_on_day(0.25, 100),
        result_on_day(2, 110),
        result_on_day(1, 80, product="Q"),
    ]
    assert answer(
        failures.retest_outcomes,
        rows,
        "product hours_to_retest retest_mean_pct outcome",
    ) == [
        ("P", 6, 90, "confirmed"),
        ("P", 42, 110, "not_confirmed"),
        ("Q", None, None, "not_retested"),
    ]


@pytest.mark.parametrize("barcode", [4006381333931.0, 1e18, inf])
def test_neighbour_mean_is_unaffected_by_extreme_value_outside_window(answer, barcode):
    rows = [
        result_on_day(0, barcode),
        result_on_day(0, 99.0),
        result_on_day(3, 99.579),
        result_on_day(4, 80),
        result_on_day(5, 100),
        result_on_day(5.001, 91),
    ]
    assert answer(
        failures.oos_instrument_context,
        rows,
        "neighbour_count neighbour_oos_count neighbour_mean_pct",
    ) == [
        (1, 0, 99.0),
        (2, 0, (99.579 + 100) / 2),
    ]


def test_flags_only_isolated_outliers_as_discordant(answer):
    replicates_by_batch = {
        "alone": (100, 100.1, 99.9, 111),
        "twins": (100, 100.1, 99.9, 111, 111),
        "both ways": (89, 100, 111),
    }
    replicates_by_batch["sound"] = (99.9, 100, 100.1)
    rows = [
        result(value, batch_id=batch_id)
        for batch_id, values in replicates_by_batch.items()
        for value in values
    ]
    assert answer(
        laboratory.discordant_replicates,
        rows,
        "batch_id assay_result_pct others_mean_pct score",
    ) == [("alone", 111, approx(100), approx(11 / (0.1 * (4 / 3) ** 0.5)))]


def test_passing_retest_clears_hold_but_preserves_worst_status(answer):
    histories = {
        "failed last": (100, 111),
        "retested": (111, 100),
        "on the limit": (100, 110),
        "sound": (100,) * 20,
    }
    rows = [
        result_on_day(day, value, batch_id=batch_id)
        for batch_id in histories
        for day, value in enumerate(histories[batch_id])
    ]
    assert answer(
        failures.batch_dispositions, rows, "batch_id worst_status latest_status action"
    ) == [
        ("failed last", "OOS", "OOS", "hold"),
        ("on the limit", "OOT", "OOT", "review"),
        ("retested", "OOS", "PASS", "investigate"),
        ("sound", "PASS", "PASS", "none"),
    ]


def test_backlog_counts_reopened_failure_as_open_and_uses_latest_closure_date(answer):
    closures = [("00", 2), ("00", None), ("01", 3), ("01", 7), ("03", 9)]
    investigations = [
        {
            "investigation_id": index,
            "sample_id": sample_id,
            "closed_at": day and START + timedelta(days=day),
        }
        for index, (sample_id, day) in enumerate(closures)
    ]
    columns = (
        "oos_count uninvestigated_count open_count closed_count mean_days_to_close"
    )
    actual = answer(
        failures.investigation_backlog,
        daily_results([0, 0, 0, 90]),
        columns,
        investigations=investigations,
    )
    assert actual == [(3, 1, 1, 1, 6)]


def test_product_code_variant_requires_unique_catalog_match(answer):
    rows = [
        result(product=code)
        for code in ("TAB-1", "tab-1", "TAB–1 ", "TAB-01", "gel1", "GEL 1", None)
    ]
    catalog = [{"product": code} for code in ("TAB-1", "GEL-1", "GEL 1")]
    assert answer(
        data_quality.product_code_variants,
        rows,
        "product registered_product",
        product_catalog=catalog,
    ) == [
        ("TAB–1 ", "TAB-1"),
        ("tab-1", "TAB-1"),
    ]


def test_result_is_late_only_when_delay_exceeds_threshold(answer):
    deadline = START + timedelta(hours=LATE_AFTER_HOURS)
    rows = [
        result_on_day(0, 0, received_at=deadline),
        result_on_day(0, 0, received_at=deadline + timedelta(hours=1)),
        result_on_day(0),
    ]
    columns = "result_count undated_count late_count late_oos_count mean_delay_hours"
    assert answer(data_quality.result_arrival_delays, rows, columns) == [
        (3, 1, 1, 1, LATE_AFTER_HOURS + 0.5)
    ]


def test_forecast_defaults_to_label_claim_when_history_has_only_infinite_values(answer):
    rows = [
        result_on_day(0, inf, spec_upper_pct=inf),
        result_on_day(200, 98),
        result_on_day(201, 99),
    ]
    assert answer(drift.batch_mean_forecast, rows, "mean_assay_pct forecast_pct") == [
        (98, 100),
        (99, 98),
    ]


def test_instrument_effect_model_ignores_infinite_results(answer):
    rows = [
        result(99.0),
        result(101.0, instrument_id="I-2"),
        result(inf, spec_upper_pct=inf),
    ]
    assert answer(
        instrument_effect_model, rows, "instrument_id result_count adjusted_mean_pct"
    ) == [
        ("I-1", 1, approx(99.5)),
        ("I-2", 1, approx(100.5)),
    ]
