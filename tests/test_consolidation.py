"""Tests that consolidation shuffles full records only when necessary and that its optimisations preserve results."""

from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from assaylens import Analysis
from assaylens.jobs.consolidation import CONSOLIDATED_QC_RUN_SQL, consolidated_qc_run
from assaylens.operators.ordering import result_order
from assaylens.scale.lookup import Lookup
from assaylens.sources.tables import read_results, replace_table
from tests.builders import as_text, result, collect_tuples, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.sessions import track_bytes_shuffled, track_rows_scanned


def correction(
    correction_id: int, sample_id: str | None, value: float | None = 99.0
) -> dict:
    corrected_at = datetime(2025, 1, correction_id)
    return {
        "correction_id": correction_id,
        "sample_id": sample_id,
        "corrected_result_pct": value,
        "corrected_at": corrected_at,
    }


def write_channels(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``data_dir``, defaulting omitted tables to empty."""
    empty_tables = dict.fromkeys(
        (
            "assay_results",
            "result_feed",
            "csv_files",
            "upload_rows",
            "result_corrections",
        ),
        (),
    )
    return write_tables(data_dir, **empty_tables | tables)


@pytest.mark.parametrize(("session_name", "moves"), [("spark", 1), ("spread_out", 2)])
def test_non_conflicting_records_shuffle_only_for_output_layout_and_large_limits_join(
    request, tmp_path, session_name, moves
):
    session = request.getfixturevalue(session_name)
    # The remarks are incompressible random data, so shuffle bytes show how often full records are shuffled.
    rng, now = Random(0), datetime(2025, 1, 1)
    existing_rows = [result(remarks=rng.randbytes(1000).hex()) for _ in range(600)]
    revised_id, uploaded_id, corrected_id = (
        row["sample_id"] for row in existing_rows[:3]
    )
    data_dir = write_tables(
        tmp_path / "data",
        assay_results=existing_rows,
        result_feed=[
            result(101.0, sample_id=revised_id, message_id=1, received_at=now)
        ],
        csv_files=[],
        upload_rows=[
            {"row_id": 1, "upload_id": 1, **as_text(result(sample_id=uploaded_id))}
        ],
        result_corrections=[
            {
                "correction_id": 1,
                "sample_id": corrected_id,
                "corrected_result_pct": 99.0,
                "corrected_at": now,
            }
        ],
    )
    with track_bytes_shuffled(session) as bytes_shuffled:
        consolidated_df = consolidated_qc_run(session, data_dir, f"{tmp_path}/out")

    assert_matches_sql(consolidated_df, CONSOLIDATED_QC_RUN_SQL, data_dir)
    displaced_df = session.read.parquet(f"{tmp_path}/out/displaced_records")
    assert sorted(collect_tuples(displaced_df, "sample_id", "source")) == [
        (revised_id, "stored"),
        (uploaded_id, "upload"),
    ]
    assert (
        round(sum(bytes_shuffled) / sum(len(row["remarks"]) for row in existing_rows))
        == moves
    )


@pytest.mark.parametrize(("session_name", "scans"), [("spark", 3), ("spread_out", 5)])
def test_deduplication_and_corrections_share_table_scans(
    request, tmp_path, session_name, scans
):
    session = request.getfixturevalue(session_name)
    existing_rows = [result() for _ in range(600)]
    data_dir = write_channels(
        tmp_path / "data",
        assay_results=existing_rows,
        upload_rows=[{"row_id": 1, "upload_id": 1, **as_text(existing_rows[0])}],
        result_corrections=[correction(1, existing_rows[1]["sample_id"])],
    )
    with track_rows_scanned(session) as rows_scanned:
        consolidated_df = consolidated_qc_run(session, data_dir, f"{tmp_path}/out")

    assert_matches_sql(consolidated_df, CONSOLIDATED_QC_RUN_SQL, data_dir)
    assert round(sum(rows_scanned) / len(existing_rows)) == scans


@pytest.mark.parametrize("session_name", ["spark", "spread_out"])
def test_corrections_handle_late_duplicate_and_null_sample_ids(
    request, tmp_path, session_name
):
    session = request.getfixturevalue(session_name)
    output_dir = f"{tmp_path}/out"
    sample_ids = ["late", "twice", None, "unknown", "unknown"]
    early_corrections = [
        *(
            correction(correction_id, sample_id)
            for correction_id, sample_id in enumerate(sample_ids, 1)
        ),
        correction(6, "blank", None),
    ]
    assert consolidated_qc_run(
        session,
        write_channels(tmp_path / "first", result_corrections=early_corrections),
        output_dir,
    ).isEmpty()

    result_rows = [
        result(sample_id=sample_id)
        for sample_id in ("late", "twice", "twice", None, "blank", "plain")
    ]
    consolidated_qc_run(
        session,
        write_channels(tmp_path / "second", assay_results=result_rows),
        output_dir,
    )
    audit_columns = (
        "sample_id",
        "assay_result_pct",
        "original_result_pct",
        "correction_id",
    )
    assert collect_tuples(
        session.table("analysed_results").orderBy("sample_id"), *audit_columns
    ) == [
        (None, 100.0, 100.0, None),
        ("blank", 100.0, 100.0, None),
        ("late", 99.0, 100.0, 1),
        ("plain", 100.0, 100.0, None),
        ("twice", 99.0, 100.0, 2),
    ]
    problems = collect_tuples(
        session.read.parquet(f"{output_dir}/ineffective_corrections"),
        "correction_id",
        "problem",
    )
    assert sorted(problems) == [
        (3, "unknown_sample"),
        (4, "unknown_sample"),
        (5, "unknown_sample"),
        (6, "no_value"),
    ]
    assert session.read.parquet(f"{output_dir}/displaced_records").isEmpty()


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_prefiltered_lookup_matches_plain_join(spread_out, how, match_nulls):
    join_key = F.when(F.col("id") % 5000 > 0, F.col("id").cast("string")).alias("key")
    left_df = spread_out.range(20_000).select("id", join_key)
    lookup_df = spread_out.range(0, 30_000, 4).select(
        join_key, F.col("id").alias("fact")
    )
    join_condition = F.expr(
        "rows.key <=> facts.key" if match_nulls else "rows.key = facts.key"
    )
    expected_df = (
        left_df.alias("rows")
        .join(lookup_df.alias("facts"), join_condition, how)
        .drop(F.col("facts.key"))
    )
    joined_df = Lookup.of(lookup_df, ["key"]).attach(
        left_df, how, salt_by=["id"], match_nulls=match_nulls, few_match=True
    )
    assert_same_rows(joined_df.toArrow(), expected_df.toArrow())


def test_prefiltered_lookup_matches_join_keys_of_different_types(spread_out):
    lookup = Lookup.of(spread_out.range(5).select(F.col("id").cast("int")), ["id"])
    assert (
        lookup.attach(
            spread_out.range(50), "semi", salt_by=["id"], few_match=True
        ).count()
        == 5
    )


def test_labelling_after_shuffle_matches_labelling_before(spark, awkward_dir):
    analysis = Analysis.fit(
        read_results(spark, awkward_dir).withColumn("odd.name", F.lit(1))
    )
    for labelled_df in (analysis.analysed, analysis.all_labelled):
        range_partitioned_df = analysis.by_range(labelled_df, result_order())
        assert range_partitioned_df.columns == labelled_df.columns
        assert sorted(map(repr, collect_tuples(range_partitioned_df))) == sorted(
            map(repr, collect_tuples(labelled_df))
        )


@pytest.mark.parametrize(
    ("setting", "suffix"), [(None, ".zstd"), ("snappy", ".snappy")]
)
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, setting, suffix
):
    session = spark.newSession()
    if setting:
        session.conf.set("spark.sql.parquet.compression.codec", setting)
    assert replace_table(session.range(3), f"{tmp_path}/table").count() == 3
    assert {path.suffixes[-2] for path in (tmp_path / "table").glob("part-*")} == {
        suffix
    }
