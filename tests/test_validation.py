"""Tests for the input validation rules. All corrupted values are synthetic test data."""

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from assaylens import InvalidInput, validate
from assaylens.functions.coercion import parse_iso_timestamp, parse_number
from assaylens.operators.uploads import (
    get_ordered_accepted_rows,
    upload_report,
    with_verdicts,
)
from assaylens.sources.tables import read_table
from tests.builders import as_text, make_df, result, collect_tuples, worked_example
from tests.comparison import assert_same_rows


def cells(spark, *row_overrides):
    """Build a raw upload DataFrame of string values, with one row per dict of overrides."""
    return make_df(
        spark,
        [{**as_text(result()), **overrides} for overrides in row_overrides],
        "upload_rows",
    )


@pytest.mark.parametrize(
    ("changes", "rule"),
    [
        ([], "empty"),
        ([{"sample_id": None}], "bad_sample_id"),
        (
            [{"sample_id": "S"}, {"sample_id": "S", "test_date": "soon"}],
            "bad_sample_id",
        ),
        ([{"test_date": "2024-02-30"}, {"spec_lower_pct": "120"}], "invalid_value"),
        ([{"assay_result_pct": "NaN"}], "invalid_value"),
        ([{"spec_lower_pct": "110"}, {"replicate": "0"}], "bad_spec"),
        ([{"replicate": "0.5"}], "bad_replicate"),
        ([{}, {"replicate": "21"}], "bad_replicate"),
    ],
)
def test_rejects_entire_input_on_first_failed_rule(spark, changes, rule):
    with pytest.raises(InvalidInput) as exc_info:
        validate(cells(spark, *changes))
    assert exc_info.value.rule == rule


def test_required_column_check_is_case_sensitive_and_lists_missing_columns(spark):
    df = cells(spark, {}).drop("product").withColumnRenamed("batch_id", "Batch_ID")
    for check in (validate, upload_report):
        with pytest.raises(
            ValueError, match="Missing required columns: batch_id, product$"
        ):
            check(df)


def test_nan_in_typed_column_is_treated_as_missing(spark):
    with pytest.raises(InvalidInput, match="unreadable: 1"):
        validate(make_df(spark, [result(), result(nan)]))


def test_preserves_valid_edge_case_values(spark):
    edge_cases = {
        "replicate": "2.5",
        "spec_upper_pct": "inf",
        "product": None,
        "batch_id": None,
        "row_id": 7,
    }
    validated_df = validate(cells(spark, edge_cases))
    assert collect_tuples(validated_df, *edge_cases) == [(2.5, inf, None, None, 7)]


def test_casts_whole_number_replicates_to_int(spark):
    validated_df = validate(cells(spark, {"replicate": "2.0"}, {"replicate": "20"}))
    assert dict(validated_df.dtypes)["replicate"] == "int"
    assert sorted(collect_tuples(validated_df, "replicate")) == [(2,), (20,)]


def test_validate_is_idempotent(spark):
    validated_df = validate(
        make_df(spark, map(as_text, worked_example()), "upload_rows")
    )
    assert_same_rows(validate(validated_df).toArrow(), validated_df.toArrow())


def test_upload_validation_is_idempotent(spark, awkward_dir):
    accepted_df = get_ordered_accepted_rows(
        with_verdicts(read_table(spark, awkward_dir, "upload_rows"))
    )
    assert_same_rows(
        get_ordered_accepted_rows(with_verdicts(accepted_df)).toArrow(),
        accepted_df.toArrow(),
    )


def test_casts_dates_to_midnight_timestamps(spark):
    df = make_df(spark, [result()]).withColumn("test_date", F.lit(date(2024, 5, 6)))
    assert collect_tuples(validate(df), "test_date") == [(datetime(2024, 5, 6),)]


def test_custom_date_format_preserves_timestamp_in_session_time_zone_dst_gap(spark):
    validated_df = validate(
        cells(spark, {"test_date": "10.03.2024 02:30"}), date_format="dd.MM.yyyy HH:mm"
    )
    assert collect_tuples(validated_df, "test_date") == [
        (datetime(2024, 3, 10, 2, 30),)
    ]
    with pytest.raises(InvalidInput, match="unreadable"):
        validate(cells(spark, {"test_date": "30.02.2024"}), date_format="dd.MM.yyyy")


def parse_texts(spark, parser, texts):
    text_df = spark.range(1).select(F.explode(F.lit(list(texts))).alias("text"))
    return dict(collect_tuples(text_df.select("text", parser(F.col("text")))))


def test_parse_number_accepts_only_plain_numeric_strings(spark):
    valid_cases = {
        "1": 1,
        " +99.5\t": 99.5,
        "5.": 5,
        ".5": 0.5,
        "-1E-2": -0.01,
        "-inf": -inf,
        "InFiNiTy": inf,
    }
    invalid_cases = [
        "",
        ".",
        "1e",
        "1,5",
        "1.5d",
        "2f",
        "0x10",
        "NaN",
        "９９",
        "1 0",
        "--1",
        "5%",
        "\u00a01",
        "infinit",
    ]
    assert parse_texts(spark, parse_number, [*valid_cases, *invalid_cases]) == {
        **valid_cases,
        **dict.fromkeys(invalid_cases),
    }


def test_parse_iso_timestamp_accepts_only_valid_iso_dates(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10T02:30:00\n": datetime(2024, 3, 10, 2, 30),
        "2024-12-31 23:59:59": datetime(2024, 12, 31, 23, 59, 59),
    }
    invalid_times = ["10:00", "24:00:00", "23:59:60", "10:00:00Z", "10:00:00.5"]
    invalid_cases = [
        "2023-02-29",
        "2024-03",
        "2024-3-1",
        "0000-01-01",
        "45000",
        *(f"2024-03-01 {time}" for time in invalid_times),
    ]
    assert parse_texts(spark, parse_iso_timestamp, [*valid_cases, *invalid_cases]) == {
        **valid_cases,
        **dict.fromkeys(invalid_cases),
    }
