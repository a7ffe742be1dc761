"""Run a script of SQL reports against the published tables."""

import re
from contextlib import ExitStack
from functools import partial, reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylens.jobs.publication import publish_results
from assaylens.plans import reports
from assaylens.scale.workspace import resolve_output_folder, run_concurrently
from assaylens.sources.tables import read_results, replace_table

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
# Matches up to the next semicolon outside quotes and comments.
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
_NAME_LINE = re.compile(
    r"^\s*--\s*name:\s*([A-Za-z]\w*)(?P<intermediate> \(intermediate\))?\s*$",
    re.MULTILINE,
)

# Maps each standard report to its (subject column, key metric column).
_KEY_METRIC_COLUMNS = {
    "product_flag_rates": ("product", "oos_rate_pct"),
    "investigation_list": ("product", "mean_assay_pct"),
    "batch_drift": ("product", "change_from_previous"),
    "instrument_signal": ("instrument_id", "flagged_results"),
}


def standard_reports() -> str:
    """Return the SQL script for the four standard reports."""
    return (
        resources.files(__package__)
        .joinpath("standard_reports.sql")
        .read_text(encoding="utf-8")
    )


def parse_named_statements(script: str) -> dict[str, str]:
    """Split a script into statements keyed by their ``-- name:`` comment, defaulting to ``report_<position>``."""
    fragments = _STATEMENT.findall(script)
    statements = [
        fragment.strip()
        for fragment in fragments
        if re.sub(_COMMENT, "", fragment, flags=re.DOTALL).strip()
    ]
    statements_by_name = {}
    for position, statement in enumerate(statements, start=1):
        name_match = _NAME_LINE.search(statement)
        name = name_match.group(1) if name_match else f"report_{position}"
        if name in statements_by_name:
            raise ValueError(f"Two statements are named {name}")
        statements_by_name[name] = statement
    return statements_by_name


def run_reports(spark: SparkSession, script: str, folder: str) -> dict[str, DataFrame]:
    """Write the result of each query in ``script`` under ``reports`` and return the stored tables by name.

    Non-query statements are rejected before anything runs, so a report cannot modify a table.

    A header such as ``-- name: totals (intermediate)`` marks a shared intermediate result rather than a report. It is
    materialised first, under ``reports/_intermediate``, and exposed to later statements as a temporary view. Its name
    must not conflict with an existing view.
    """
    statements = parse_named_statements(script)
    intermediate_names = [
        name for name, sql in statements.items() if _is_intermediate(sql)
    ]
    with ExitStack() as view_cleanup:
        # Plan every statement first so that an invalid one fails before anything is written.
        for name, sql in statements.items():
            query_df = _query(spark, sql)
            if name in intermediate_names:
                query_df.createTempView(name)
                view_cleanup.callback(spark.catalog.dropTempView, name)
        for name in intermediate_names:
            stored_df = replace_table(
                _query(spark, statements[name]),
                f"{folder}/reports/_intermediate/{name}",
            )
            stored_df.createOrReplaceTempView(name)
        report_dfs = {
            name: _query(spark, sql)
            for name, sql in statements.items()
            if name not in intermediate_names
        }
    write_tasks = [
        partial(replace_table, df, f"{folder}/reports/{name}")
        for name, df in report_dfs.items()
    ]
    return dict(zip(report_dfs, run_concurrently(spark, *write_tasks)))


def _is_intermediate(statement: str) -> bool:
    name_match = _NAME_LINE.search(statement)
    return bool(name_match and name_match["intermediate"])


def _query(spark: SparkSession, statement: str) -> DataFrame:
    # Only queries parse inside parentheses, so this rejects DDL and DML.
    return spark.sql(f"({statement}\n)")


def sql_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the analysis, write the four standard SQL reports and return the key metric for each report row."""
    folder = resolve_output_folder(spark, output_dir, "sql-reports")
    publish_results(read_results(spark, data_dir), folder)
    report_dfs = run_reports(spark, standard_reports(), folder)
    return reduce(
        DataFrame.unionByName,
        (_select_key_metrics(name, df) for name, df in report_dfs.items()),
    )


def _select_key_metrics(report_name: str, df: DataFrame) -> DataFrame:
    subject_column, metric_column = _KEY_METRIC_COLUMNS[report_name]
    if "batch_id" not in df.columns:
        df = df.withColumns({"batch_id": F.lit(None), "test_date": F.lit(None)})
    return df.select(
        F.lit(report_name).alias("report"),
        F.col(subject_column).alias("subject"),
        "batch_id",
        "test_date",
        F.col(metric_column).cast("double").alias("figure"),
    )


SQL_REPORT_RUN_SQL = f"""
SELECT 'investigation_list' AS report, product AS subject, batch_id, test_date, mean_assay_pct AS figure
FROM ({reports.INVESTIGATION_LIST_SQL})
UNION ALL
SELECT 'batch_drift', product, batch_id, test_date, change_from_previous FROM ({reports.BATCH_DRIFT_SQL})
UNION ALL
SELECT 'product_flag_rates', product, NULL, NULL, oos_rate_pct FROM ({reports.PRODUCT_FLAG_RATES_SQL})
UNION ALL
SELECT 'instrument_signal', instrument_id, NULL, NULL, flagged_results FROM ({reports.INSTRUMENT_SIGNAL_SQL})"""
