"""Tests that two incremental loads produce the same tables, including side outputs, as a full load of their union."""

from datetime import date, datetime
from assaylens.jobs.corrections import apply_corrections
from assaylens.jobs.feed_merge import upsert_feed_results
from assaylens.jobs.summaries import incremental_control_limits
from assaylens.jobs.uploads import append_new_uploads
from assaylens.scale.workspace import run_concurrently
from assaylens.sources.loads import LoadLog
from assaylens.sources.tables import read_table
from tests.builders import as_text, result, collect_tuples, write_tables
from tests.comparison import assert_same_rows

JANUARY = datetime(2024, 1, 15)
FEBRUARY = datetime(2024, 2, 15)


def run_incremental_and_full_load(job, spark, base_dir, first_load, second_load):
    """Return the job's results for two incremental loads into ``in_turn`` and a full load of their union into ``at_once``."""

    def run_loads(output_name, **loads):
        for load_name, tables in loads.items():
            result_df = job(
                spark,
                write_tables(base_dir / load_name, **tables),
                f"{base_dir}/{output_name}",
            )
        return result_df

    full_load = {
        table: first_load[table]
        + [row for row in second_load[table] if row not in first_load[table]]
        for table in first_load
    }
    return run_concurrently(
        spark,
        lambda: run_loads("in_turn", first=first_load, second=second_load),
        lambda: run_loads("at_once", union=full_load),
    )


def assert_incremental_matches_full_load(spark, base_dir, table):
    """Assert that ``table`` has the same rows in both outputs, across any load partitions, and return the incremental one."""
    incremental_df, full_df = (
        spark.read.parquet(f"{base_dir}/{output_name}/{table}").drop("load")
        for output_name in ("in_turn", "at_once")
    )
    assert_same_rows(incremental_df.toArrow(), full_df.toArrow())
    return incremental_df


def test_late_arriving_row_is_merged_into_its_monthly_aggregate(spark, tmp_path):
    january_rows = [
        result(value, product=product, received_at=JANUARY)
        for product in "PQ"
        for value in (99.0, 100.0, 101.0)
    ]
    february_rows = [
        result(98.0, received_at=FEBRUARY),
        result(102.0, received_at=FEBRUARY),
        result(test_date=JANUARY),
    ]
    loads = {"assay_results": january_rows}, {
        "assay_results": [*february_rows, january_rows[0]]
    }
    incremental_df, full_df = run_incremental_and_full_load(
        incremental_control_limits, spark, tmp_path, *loads
    )
    assert_same_rows(incremental_df.toArrow(), full_df.toArrow())
    assert sorted(
        collect_tuples(
            incremental_df, "product", "load_month", "added_n", "reference_n"
        )
    ) == [
        ("P", date(2024, 1, 1), 4, 4),
        ("P", date(2024, 2, 1), 2, 6),
        ("Q", date(2024, 1, 1), 3, 3),
    ]


def test_corrections_apply_across_loads_and_ineffective_ones_stay_reported(
    spark, tmp_path
):
    def make_correction(correction_id, sample_id, value):
        return {
            "correction_id": correction_id,
            "sample_id": sample_id,
            "corrected_result_pct": value,
            "corrected_at": JANUARY,
        }

    first_load = {
        "assay_results": [result(sample_id="old")],
        "result_corrections": [
            make_correction(1, "awaited", 91.0),
            make_correction(2, "never", 92.0),
            make_correction(3, "old", None),
        ],
    }
    second_load = {
        "assay_results": [result(sample_id="awaited"), result(sample_id="new")],
        "result_corrections": [
            make_correction(4, "new", 94.0),
            make_correction(5, "old", 95.0),
        ],
    }
    incremental_df, full_df = run_incremental_and_full_load(
        apply_corrections, spark, tmp_path, first_load, second_load
    )
    assert_same_rows(incremental_df.toArrow(), full_df.toArrow())
    assert dict(collect_tuples(incremental_df, "sample_id", "assay_result_pct")) == {
        "awaited": 91,
        "new": 94,
        "old": 95,
    }
    ineffective_df = assert_incremental_matches_full_load(
        spark, tmp_path, "ineffective_corrections"
    )
    assert dict(collect_tuples(ineffective_df, "correction_id", "problem")) == {
        2: "unknown_sample",
        3: "no_value",
    }


def test_upsert_includes_results_stored_after_first_merge(spark, tmp_path):
    def make_message(message_id, sample_id, value):
        return result(
            value, sample_id=sample_id, message_id=message_id, received_at=JANUARY
        )

    first_load = {
        "assay_results": [result(sample_id="old")],
        "result_feed": [make_message(1, "early", 91.0), make_message(2, "x", None)],
    }
    second_load = {
        "assay_results": [
            result(sample_id="early", remarks="stored later"),
            result(sample_id="new"),
        ],
        "result_feed": [make_message(3, "fed", 93.0)],
    }
    incremental_df, _ = run_incremental_and_full_load(
        upsert_feed_results, spark, tmp_path, first_load, second_load
    )
    expected_actions = {
        "old": "kept",
        "early": "updated",
        "new": "kept",
        "fed": "inserted",
    }
    assert (
        dict(collect_tuples(incremental_df, "sample_id", "action")) == expected_actions
    )
    merged_dfs = (
        LoadLog(spark, f"{tmp_path}/{output_name}/merged_results").latest(
            incremental_df
        )
        for output_name in ("in_turn", "at_once")
    )
    assert_same_rows(*(df.toArrow() for df in merged_dfs))
    assert (
        assert_incremental_matches_full_load(
            spark, tmp_path, "invalid_messages"
        ).count()
        == 1
    )


def test_rejected_uploads_are_retained_and_conflicting_ones_reserve_sample_ids(
    spark, tmp_path
):
    def make_upload(upload_id, *sample_ids):
        rows = (as_text(result(sample_id=sample_id)) for sample_id in sample_ids)
        return [
            {**row, "upload_id": upload_id, "row_id": 10 * upload_id + index}
            for index, row in enumerate(rows)
        ]

    first_load = {
        "assay_results": [result(sample_id="a")],
        "upload_rows": make_upload(1, "a", "b") + make_upload(2, "c", "c"),
    }
    second_load = {
        "assay_results": [result(sample_id="d")],
        "upload_rows": make_upload(3, "b") + make_upload(4, "c") + make_upload(5, "d"),
    }
    incremental_df, _ = run_incremental_and_full_load(
        append_new_uploads, spark, tmp_path, first_load, second_load
    )
    assert dict(collect_tuples(incremental_df, "upload_id", "outcome")) == {
        3: "id_clash",
        4: "loaded",
        5: "id_clash",
    }
    rejected_df = assert_incremental_matches_full_load(
        spark, tmp_path, "refused_uploads"
    )
    assert dict(collect_tuples(rejected_df, "upload_id", "outcome")) == {
        1: "id_clash",
        2: "invalid",
        3: "id_clash",
        5: "id_clash",
    }
    assert sorted(
        collect_tuples(
            assert_incremental_matches_full_load(spark, tmp_path, "stored_results"),
            "sample_id",
        )
    ) == [("a",), ("c",), ("d",)]
