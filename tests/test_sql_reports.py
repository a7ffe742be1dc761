"""SQL reports share table scans, and intermediate queries have no side effects."""

import pytest
from pyspark.errors import AnalysisException, ParseException
from assaylens.jobs.sql_reports import run_reports, sql_report_run
from tests.builders import result, collect_tuples, write_tables

NUMBERS_SQL = "-- name: numbers (intermediate)\nSELECT id FROM range(4);\n"


def test_empty_input_produces_empty_reports(spark, tmp_path):
    assert sql_report_run(
        spark, write_tables(tmp_path / "data", assay_results=[]), f"{tmp_path}/out"
    ).isEmpty()


def test_intermediate_query_is_excluded_from_reports_and_its_view_is_dropped(
    spark, tmp_path
):
    script = f"""{NUMBERS_SQL}-- name: doubled (intermediate)
        SELECT 2 * id AS id FROM numbers;
        -- name: total
        SELECT sum(id) AS total FROM doubled"""
    reports = run_reports(spark, script, str(tmp_path))
    assert {name: collect_tuples(df) for name, df in reports.items()} == {
        "total": [(12,)]
    }
    assert not spark.catalog.tableExists("numbers")


def test_intermediate_query_is_not_materialized_if_later_statement_is_rejected(
    spark, tmp_path
):
    with pytest.raises(ParseException):
        run_reports(spark, f"{NUMBERS_SQL}DROP VIEW numbers", str(tmp_path))
    assert not (tmp_path / "reports").exists() and not spark.catalog.tableExists(
        "numbers"
    )


def test_intermediate_query_cannot_replace_existing_view(spark, tmp_path):
    session = spark.newSession()
    session.range(1).createTempView("numbers")
    with pytest.raises(AnalysisException, match="already exists"):
        run_reports(session, NUMBERS_SQL, str(tmp_path))
    assert session.table("numbers").count() == 1
