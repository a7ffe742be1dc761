"""Tests that stored results with no match in the feed are not shuffled, even if the feed is too large to broadcast."""

from datetime import datetime

import pytest

from assaylens.jobs.feed_merge import UPSERT_FEED_RESULTS_SQL, upsert_feed_results
from assaylens.operators.feed import filter_unrevised_results
from assaylens.sources.tables import read_results, read_table
from tests.builders import result, write_tables
from tests.comparison import assert_matches_sql
from tests.sessions import track_rows_shuffled

STORED, REVISED = 2000, 10


@pytest.fixture
def data_dir(tmp_path) -> str:
    existing_rows = [result() for _ in range(STORED)]
    feed_rows = [
        {
            **row,
            "assay_result_pct": 101.0,
            "message_id": message_id,
            "received_at": datetime(2025, 1, 1),
        }
        for message_id, row in enumerate([*existing_rows[:REVISED], result()])
    ]
    return write_tables(tmp_path, assay_results=existing_rows, result_feed=feed_rows)


def test_upsert_does_not_shuffle_unmatched_results(spread_out, data_dir):
    with track_rows_shuffled(spread_out) as rows_shuffled:
        merged_df = upsert_feed_results(spread_out, data_dir)
    assert_matches_sql(merged_df, UPSERT_FEED_RESULTS_SQL, data_dir)
    assert sum(rows_shuffled) < STORED / 10


def test_filter_does_not_shuffle_unrevised_results(spread_out, data_dir):
    results_df = read_results(spread_out, data_dir)
    feed_df = read_table(spread_out, data_dir, "result_feed")
    with track_rows_shuffled(spread_out) as rows_shuffled:
        assert (
            len(filter_unrevised_results(results_df, feed_df).collect())
            == STORED - REVISED
        )
    assert sum(rows_shuffled) < STORED / 10
