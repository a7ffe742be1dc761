"""End-to-end tests for the command-line interface."""

from assaylens.cli import main
from tests.builders import MEASUREMENT_FIELDS, as_text, result, collect_tuples


def test_generate_run_sql_lookup_and_review_commands(spark, tmp_path, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args], spark) == 0
        return capsys.readouterr().out

    output_dir = tmp_path / "published"
    run_cli("generate", tmp_path)
    run_output = run_cli(
        "run",
        tmp_path / "synthetic_results_csv",
        output_dir,
        "--strict",
        "--database",
        "default",
    )
    assert "|108|36|" in run_output.replace(" ", "")
    assert (
        spark.newSession().sql("SELECT * FROM default.analysed_results").count() == 108
    )
    assert "API-B-006" in run_cli("sql", output_dir)
    assert "S-2006-3" in run_cli("lookup", output_dir, "API-B", "API-B-006")
    review_output = run_cli(
        "review",
        output_dir,
        "--products",
        "API-A",
        "--statuses",
        "OOT",
        "--export",
        tmp_path,
    )
    assert "S-1008-2" in review_output and "S-2006-3" not in review_output
    assert (
        "S-1008-2"
        in next((tmp_path / "selected_results_csv").glob("*.csv")).read_text()
    )


def test_invalid_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text("sample_id\nS1\n")
    assert main(["run", f"{tmp_path}/in.csv", f"{tmp_path}/out"], spark) == 1
    assert "missing_columns" in capsys.readouterr().err


def test_missing_path_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["run", f"{tmp_path}/nowhere.csv", f"{tmp_path}/out"], spark) == 1
    assert "nowhere.csv" in capsys.readouterr().err


def test_intake_ingests_directory_of_files_with_different_headers(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for file_name, columns in {
        "a.csv": list(MEASUREMENT_FIELDS),
        "b.csv": sorted(MEASUREMENT_FIELDS),
        "c.csv": ["product"],
    }.items():
        row = as_text(result())
        (tmp_path / "inbox" / file_name).write_text(
            ",".join(columns) + "\n" + ",".join(map(row.get, columns))
        )
    (tmp_path / "inbox" / "d.csv").touch()
    assert main(["intake", f"{tmp_path}/inbox", f"{tmp_path}/out"], spark) == 0
    assert (
        collect_tuples(spark.table("analysed_results"), "qc_status") == [("PASS",)] * 2
    )
    rejected_files_df = spark.read.parquet(f"{tmp_path}/out/rejected_files")
    assert dict(
        collect_tuples(rejected_files_df, "file_name", "verdict")
    ) == dict.fromkeys(["c.csv", "d.csv"], "missing_columns")
    rejected_records = collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/rejected_records").orderBy("record_no"),
        "text",
    )
    assert [text for (text,) in rejected_records] == (
        tmp_path / "inbox" / "c.csv"
    ).read_text().splitlines()


def test_named_query_writes_its_result(spark, awkward_dir, tmp_path):
    assert (
        main(["query", "baseline_gaps", awkward_dir, "--output", str(tmp_path)], spark)
        == 0
    )
    result_df = spark.read.parquet(f"{tmp_path}/baseline_gaps_result")
    assert sorted(collect_tuples(result_df, "product")) == [("FAILING",), ("SINGLE",)]
