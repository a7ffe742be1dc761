"""Tests that risk features are correct for any block size and shuffle each result only once."""

from datetime import datetime
from math import log

import pytest
from pyspark.sql import functions as F

from assaylens.models.failure_risk import risk_features
from assaylens.schema import DEFAULT_CUTOFF
from tests.builders import make_df, result, collect_tuples
from tests.sessions import track_rows_shuffled


def test_results_are_shuffled_once_and_skewed_day_is_split_across_partitions(
    spread_out,
):
    earlier_rows = [
        result(0.0 if i < 20 else 100.0, analyst_id=None) for i in range(100)
    ]
    skewed_day_rows = [
        result(batch_id="B2", test_date=datetime(2024, 3, 2), analyst_id=None)
        for _ in range(500)
    ]
    with track_rows_shuffled(spread_out) as rows_shuffled:
        features_df = risk_features(
            make_df(spread_out, earlier_rows + skewed_day_rows), DEFAULT_CUTOFF
        )

    prior_rate = (20 + 1) / (600 + 2)
    smoothed_rate = (20 + 30 * prior_rate) / (100 + 30)
    expected = {
        row["sample_id"]: log(prior_rate / (1 - prior_rate)) for row in earlier_rows
    }
    expected |= {
        row["sample_id"]: log(smoothed_rate / (1 - smoothed_rate))
        for row in skewed_day_rows
    }
    for feature in ("product_ever", "instrument_id_ever", "analyst_id_ever"):
        assert dict(collect_tuples(features_df, "sample_id", feature)) == pytest.approx(
            expected
        )
    partition_sizes = [
        size
        for (size,) in collect_tuples(
            features_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 600 and max(partition_sizes) < 60
    assert rows_shuffled.count(600) == 1
