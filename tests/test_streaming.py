"""Streaming queries produce the same tables as a single batch run, regardless of arrival order or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from assaylens.catalog import named_queries
from assaylens.plans.shared_sql import MESSAGE_CTES
from assaylens.sources.loads import LoadLog
from assaylens.streaming.drift_alarms import stream_drift_alarms
from assaylens.streaming.intake import stream_classify_results
from assaylens.streaming.runner import STREAM_SCHEMAS, TriggerConfig
from assaylens.streaming.state import ChangeLog
from tests.builders import make_arrow_table, result, collect_tuples, write_tables
from tests.comparison import assert_matches_sql
from tests.sessions import track_rows_scanned, run_cases_concurrently

STREAMING_QUERIES = {
    name: query for name, query in named_queries().items() if query.accepts("pacing")
}
APPEND_MODE_QUERIES = {
    "stream_csv_intake",
    "stream_validate_feed",
    "stream_classify_results",
}
ONE_FILE_AT_A_TIME = TriggerConfig(files_per_batch=1)
NUM_PARTS = 3


def with_few_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def session(spark):
    return with_few_partitions(spark)


def deliver_part(source_dir: str, input_dir: Path, part: int) -> None:
    """Write one part file per streaming table to the input directory. Source rows are in random order."""
    input_dir.mkdir(exist_ok=True)
    if part == 0:
        shutil.copy(
            f"{source_dir}/assay_results.parquet", input_dir / "assay_results.parquet"
        )
    for table in STREAM_SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{table}.parquet")
        table_dir = input_dir / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        # Spark ignores names with a leading underscore, so a running stream never reads a partially written file.
        pq.write_table(
            source_table.take(list(range(part, source_table.num_rows, NUM_PARTS))),
            table_dir / "_arriving",
        )
        (table_dir / "_arriving").rename(table_dir / f"part-{part}.parquet")


@pytest.fixture(scope="module")
def resumed(request, spark, awkward_dir, tmp_path_factory):
    def stop_and_resume(name):
        session = with_few_partitions(spark)
        base_dir = tmp_path_factory.mktemp(name)
        input_dir = base_dir / "inbox"
        output_dir = base_dir / "out"
        for part in (0, 1):
            deliver_part(awkward_dir, input_dir, part)
        STREAMING_QUERIES[name].run(
            session, str(input_dir), str(output_dir), ONE_FILE_AT_A_TIME
        )

        # Simulate a crash after the second micro-batch is written but before it is committed to the checkpoint.
        for commit_file in ("1", ".1.crc"):
            (output_dir / "progress" / "commits" / commit_file).unlink()
        deliver_part(awkward_dir, input_dir, 2)
        return STREAMING_QUERIES[name].run(
            session, str(input_dir), str(output_dir), ONE_FILE_AT_A_TIME
        )

    yield from run_cases_concurrently(request, stop_and_resume)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_micro_batch_replay_after_restart_is_idempotent(resumed, awkward_dir, name):
    assert_matches_sql(
        resumed[(name,)].result(), STREAMING_QUERIES[name].sql, awkward_dir
    )


def test_flagged_results_alert_once_and_invalid_messages_are_quarantined(
    session, awkward_dir, tmp_path
):
    for _ in range(2):
        labelled_df = stream_classify_results(session, awkward_dir, str(tmp_path))
    alerts_df = LoadLog(session, f"{tmp_path}/alerts").read()
    assert sorted(collect_tuples(alerts_df, "message_id")) == sorted(
        collect_tuples(labelled_df.where("qc_status <> 'PASS'"), "message_id")
    )
    invalid_df = LoadLog(session, f"{tmp_path}/invalid_messages").read()
    assert_matches_sql(
        invalid_df,
        f"WITH {MESSAGE_CTES} FROM messages WHERE verdict <> 'accepted'",
        awkward_dir,
    )
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def test_instrument_drift_alarms_start_promptly_and_stop_once_baseline_adapts(
    session, tmp_path
):
    rng = Random(2)
    start = datetime(2024, 1, 1)
    shift_day = 130
    rows = [
        result(
            rng.gauss(100 + 0.8 * (instrument == 0 and day >= shift_day), 0.5),
            instrument_id=f"I{instrument}",
            test_date=start + timedelta(days=day),
            message_id=message_id,
            received_at=start,
        )
        for message_id, (day, instrument, _) in enumerate(
            product(range(200), range(8), range(4))
        )
    ]
    data_dir = write_tables(
        tmp_path,
        assay_results=rows[: len(rows) // 2],
        result_feed=rows[len(rows) // 2 :],
    )
    alarms = (
        stream_drift_alarms(session, data_dir)
        .where("subject_type = 'instrument'")
        .collect()
    )
    assert {(alarm.subject, alarm.direction) for alarm in alarms} == {("I0", "up")}
    delays = [(alarm.day - start.date()).days - shift_day for alarm in alarms]
    assert 0 <= min(delays) <= 5 and max(delays) < 60


def test_new_product_is_monitored_after_warm_up_with_out_of_order_data(
    session, tmp_path
):
    def make_message(msg_id, day, value, **overrides):
        return result(
            value,
            test_date=start + timedelta(days=day),
            message_id=msg_id,
            received_at=start,
            **overrides,
        )

    # The first week has mean 100 and SD 1. Values then alternate by 0.1 around 100, and jump by 6 on day 47.
    start = datetime(2025, 1, 1)
    values = [99, 101, 99, 101, 99, 101, 100, *[99.9, 100.1] * 20, 106]
    feed = [
        make_message(day, day, float(value), product="NEW", instrument_id="I-9")
        for day, value in enumerate(values)
    ]
    feed.append(make_message(99, 3, 100.0, product="RARE", instrument_id=None))
    data_dir = write_tables(
        tmp_path / "data", assay_results=[result(99.0), result(101.0)]
    )
    for part, messages in enumerate([feed[20:], feed[3:20], feed[:3]]):
        add_file(data_dir, "result_feed", part, messages)
        alarms_df = stream_drift_alarms(session, data_dir, f"{tmp_path}/out")

    # The baseline window covers days 7 to 40, and the jump is clipped to 4 in the weekly mean.
    expected_score = pytest.approx(
        4 / 7 / (0.1 * (34 / 33) ** 0.5 * (1 / 7 + 1 / 34) ** 0.5)
    )
    actual = sorted(
        collect_tuples(alarms_df, "subject", "day", "baseline_days", "shift_score")
    )
    assert actual == [
        (subject, start.date() + timedelta(days=47), 34, expected_score)
        for subject in ("I-9", "NEW")
    ]
    assert_matches_sql(
        alarms_df, STREAMING_QUERIES["stream_drift_alarms"].sql, data_dir
    )
    assert collect_tuples(
        ChangeLog(session, f"{tmp_path}/out/unwatched", ["subject"]).rows()
    ) == [("product", "RARE")]


def add_file(data_dir: str, table: str, part: int, rows: list[dict]) -> None:
    Path(data_dir, f"{table}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, table),
        Path(data_dir, f"{table}.parquet", f"part-{part}.parquet"),
    )


@pytest.mark.parametrize("name", sorted(STREAMING_QUERIES.keys() - APPEND_MODE_QUERIES))
def test_incremental_update_scans_little_state_and_no_historical_results(
    session, tmp_path, name
):
    def make_message(i):
        dimensions = {
            "product": f"P{i % 2000}",
            "batch_id": f"B{i % 9973}",
            "instrument_id": f"I{i % 3000}",
        }
        test_date = start + timedelta(days=i % 7 * 9)
        value = (100 if i % 7 < 3 else 50) + i / num_rows
        id_fields = {"sample_id": f"F{i % num_rows}", "message_id": i}
        return result(
            value, test_date=test_date, received_at=start, **id_fields, **dimensions
        )

    num_rows = 60_000
    start = datetime(2025, 1, 1)
    output_dir = f"{tmp_path}/out"
    feed = list(map(make_message, range(num_rows)))
    historical_rows = [{**row, "sample_id": f"S{i}"} for i, row in enumerate(feed)]
    data_dir = write_tables(tmp_path / "data", assay_results=historical_rows)
    correction_fields = {"corrected_result_pct": 99.0, "corrected_at": start}
    corrections = [
        {**row, **correction_fields, "correction_id": row["message_id"]} for row in feed
    ]
    add_file(data_dir, "result_feed", 0, feed)
    add_file(data_dir, "result_corrections", 0, corrections)
    STREAMING_QUERIES[name].run(session, data_dir, output_dir)

    add_file(data_dir, "result_feed", 1, [make_message(num_rows + 1)])
    with track_rows_scanned(session) as rows_scanned:
        actual_df = STREAMING_QUERIES[name].run(session, data_dir, output_dir)
    assert 0 < max(rows_scanned) < num_rows / 10 and sum(rows_scanned) < num_rows / 4
    assert_matches_sql(actual_df, STREAMING_QUERIES[name].sql, data_dir)


def test_change_log_compacts_and_handles_replayed_loads(spark, tmp_path):
    change_log = ChangeLog(spark, str(tmp_path / "log"), ["key"], merge_every=2)
    for load_id, key, num_rows in [
        (0, "a", 2),
        (1, "b", 3),
        (2, "a", 1),
        (2, "a", 1),
        (3, "c", 1),
        (4, "b", 0),
        (5, "c", 0),
    ]:
        df = spark.range(num_rows).selectExpr(
            f"'{key}' AS key", "nullif(id, 0) AS value"
        )
        change_log.replace(
            change_log.touched_by(spark.sql(f"SELECT '{key}' AS key")), df, load_id
        )
    assert collect_tuples(change_log.rows()) == [("a", None)]
    assert (
        change_log.read(
            change_log.touched_by(spark.sql("VALUES 'a', 'b' AS keys(key)")), as_of=1
        ).count()
        == 5
    )
    assert {Path(path).parent.name for path in change_log.rows().inputFiles()} == {
        "load=0",
        "load=4",
        "load=5",
    }


def test_processing_time_trigger_polls_for_files_until_stopped(
    session, awkward_dir, tmp_path
):
    job = STREAMING_QUERIES["stream_validate_feed"]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"

    def wait_for_micro_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (output_dir / "progress" / "commits" / str(batch_id)).exists():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    deliver_part(awkward_dir, input_dir, 0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job.run,
            session,
            str(input_dir),
            str(output_dir),
            TriggerConfig(interval="200 milliseconds"),
        )
        try:
            for part in range(1, NUM_PARTS):
                wait_for_micro_batch(part - 1)
                deliver_part(awkward_dir, input_dir, part)
            wait_for_micro_batch(NUM_PARTS - 1)
        finally:
            for query in session.streams.active:
                query.stop()
    assert_matches_sql(future.result(), job.sql, awkward_dir)
