"""Tests for CSV parsing, tables bucketed by product, incremental loads and synthetic data."""

import csv
import io
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from assaylens import analyse, demo_catalog, synthetic_results, validate
from assaylens.operators.deliveries import scan_records
from assaylens.sources.buckets import BUCKETS_SETTING, BucketedTable
from assaylens.sources.loads import LoadLog
from assaylens.sources.tables import read_results
from tests.builders import make_df, result, collect_tuples
from tests.comparison import assert_same_rows
from tests.sessions import physical_plan


def csv_edge_case_pairs(count, alphabet='a,"\r\n \\#é'):
    """Generate random string pairs containing CSV special characters."""
    rng = Random(4)
    return [
        tuple("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(2))
        for _ in range(count)
    ]


def test_csv_round_trip_preserves_special_characters(spark):
    pairs = csv_edge_case_pairs(3000)
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("product", "remarks"), *pairs])
    records_df = scan_records(
        make_df(spark, [{"file_id": 1, "content": buffer.getvalue()}], "csv_files")
    )
    assert (
        collect_tuples(records_df.orderBy("record_no"), "product", "remarks") == pairs
    )


def test_key_lookup_prunes_partitions_regardless_of_reader_config(
    spark, awkward_dir, tmp_path
):
    writer_session = spark.newSession()
    path = str(tmp_path / "table")
    writer_session.conf.set(BUCKETS_SETTING, "31")
    BucketedTable(writer_session, path, ["product"]).replace(
        read_results(writer_session, awkward_dir), ["sample_id"]
    )
    results_df = read_results(spark, awkward_dir)
    table = BucketedTable(spark, path, ["product"])
    for product in ("0417", ""):
        actual_df = table.fetch(product)
        assert_same_rows(
            actual_df.toArrow(), results_df.where(F.col("product") == product).toArrow()
        )
        assert (
            "-of-31"
            in physical_plan(actual_df).split("PartitionFilters: [")[1].split("]")[0]
        )
    assert table.buckets_of(results_df.limit(0)).isEmpty()

    table.replace(results_df.where("replicate = 99"), ["sample_id"])
    assert_same_rows(table.read().toArrow(), results_df.limit(0).toArrow())


def test_incomplete_load_is_ignored_then_overwritten(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path / "log"))
    log.write(spark.range(0, 2))
    log.write(spark.range(90, 95))
    (tmp_path / "log" / "load=1" / "_SUCCESS").unlink()
    assert sorted(collect_tuples(log.read())) == [(0,), (1,)]
    log.append_unseen(spark.range(1, 4), "id")
    assert log.loads() == [0, 1]
    assert sorted(collect_tuples(log.read())) == [(0,), (1,), (2,), (3,)]
    with pytest.raises(ValueError, match="already past load 0"):
        log.write(spark.range(1), 0)


def test_synthetic_results_depend_only_on_seed(spark, spread_out):
    reference_df = synthetic_results(demo_catalog(spark), seed=7)
    assert_same_rows(
        synthetic_results(demo_catalog(spread_out), seed=7).toArrow(),
        reference_df.toArrow(),
    )
    assert set(collect_tuples(synthetic_results(demo_catalog(spark), seed=8))) != set(
        collect_tuples(reference_df)
    )


def test_analysis_flags_injected_anomalies_and_retains_all_batches(spark):
    analysis = analyse(synthetic_results(demo_catalog(spark)), strict=True)
    statuses = dict(collect_tuples(analysis.analysed, "sample_id", "qc_status"))
    assert (len(statuses), analysis.batch_summary.count()) == (108, 36)
    assert (statuses["S-2006-3"], statuses["S-1008-2"]) == ("OOS", "OOT")


def test_large_synthetic_table_passes_validation(spark):
    catalog_df = demo_catalog(spark).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(6)))
    )
    df = synthetic_results(
        catalog_df.withColumn("product", F.concat("product", "copy")),
        batches_per_product=1100,
    )
    rows = {row.sample_id: row for row in validate(df).collect()}
    assert len(rows) == 12 * 1100 * 3
    assert [
        rows[sample].assay_result_pct for sample in ("S-1008-2", "S-1015-1", "S-2006-3")
    ] == [101.95, 98.05, 103.1]
    assert [rows[sample].batch_id for sample in ("S-11001-1", "S-1-1001-1")] == [
        "API-B5-001",
        "API-A1-1001",
    ]
    assert rows["S-12-1100-3"].test_date == datetime(2025, 1, 6) + timedelta(
        days=3 * 12 * 1100
    )


def test_synthetic_dates_wrap_only_when_calendar_days_is_set(spark):
    with pytest.raises(ValueError, match="calendar_days"):
        synthetic_results(demo_catalog(spark), batches_per_product=500_000)
    days_df = (
        synthetic_results(demo_catalog(spark), calendar_days=9)
        .select(F.day("test_date"))
        .distinct()
    )
    assert sorted(collect_tuples(days_df)) == [(6,), (9,), (12,)]
