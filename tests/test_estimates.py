"""Tests that sketches and random samples stay within their documented error bounds."""

from collections import Counter
from math import sqrt

import numpy as np
import pytest
from pytest import approx
from assaylens.jobs.summaries import approx_distinct_batches
from assaylens.operators.sketches import (
    FAILURE_DIMENSIONS,
    find_frequent_failure_sources,
)
from assaylens.plans.failures import approx_frequent_oos_sources
from tests.builders import meets_spec, stored_rows, collect_tuples


@pytest.fixture(params=["sample", "awkward"])
def folder(request, folders) -> str:
    return folders[request.param]


def baseline_rows(data_dir):
    return [
        row
        for row in stored_rows(data_dir)
        if meets_spec(row) and row["product"] is not None
    ]


def assert_frequent_sources(actual, failures):
    total = len(failures)
    exact_counts = Counter(
        (dimension, row[dimension])
        for row in failures
        for dimension in FAILURE_DIMENSIONS
        if row[dimension] is not None
    )
    estimates = {(row.dimension, row.source): row.approx_oos_count for row in actual}
    assert {row.total_oos for row in actual} == {total}
    assert estimates.keys() >= {
        source for source, count in exact_counts.items() if count >= 0.01 * total
    }
    for source, estimate in estimates.items():
        assert exact_counts[source] >= 0.008 * total
        assert estimate == approx(exact_counts[source], abs=0.002 * total)


def test_frequent_failure_sources(spark, folder):
    failures = [row for row in stored_rows(folder) if not meets_spec(row)]
    assert_frequent_sources(
        approx_frequent_oos_sources(spark, folder).collect(), failures
    )


def test_finds_frequent_sources_when_cardinality_exceeds_sketch_capacity(spark):
    failures_df = spark.range(120_000, numPartitions=3).selectExpr(
        "string(if(id % 100 = 0, -1, id)) AS product",
        "string(if(id % 130 = 0, -1, id)) AS batch_id",
        "string(id % 99) AS analyst_id",
        "if(id % 3 = 0, NULL, string(id % 50000)) AS instrument_id",
        "0D AS assay_result_pct",
        "90D AS spec_lower_pct",
        "110D AS spec_upper_pct",
    )
    assert_frequent_sources(
        find_frequent_failure_sources(failures_df).collect(),
        failures_df.toArrow().to_pylist(),
    )
