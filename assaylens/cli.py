"""Command-line interface."""

import argparse
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from assaylens.catalog import named_queries
from assaylens.functions.csv_text import MISSING_WORDS
from assaylens.jobs.batch_run import run_batch
from assaylens.jobs.dashboard import review_panels
from assaylens.jobs.exports import write_synthetic_csv
from assaylens.jobs.file_intake import analyse_each_file, combine_valid_files
from assaylens.jobs.sql_reports import run_reports, standard_reports
from assaylens.operators.deliveries import CheckedFiles
from assaylens.operators.validation import InvalidInput
from assaylens.scale.workspace import MissingSharedFolderError
from assaylens.session import build_session
from assaylens.sources.csv_io import list_deliveries, read_deliveries, write_csv
from assaylens.sources.published import PublishedTables
from assaylens.sources.synthetic import (
    DEFAULT_BATCHES_PER_PRODUCT,
    DEFAULT_SEED,
    demo_catalog,
)
from assaylens.sources.tables import replace_table
from assaylens.streaming.runner import TriggerConfig

DisplayTables = dict[str, DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print the first rows of each result and return the exit code."""
    options = _parser().parse_args(argv)
    try:
        tables = options.command(spark or build_session(options.master), options)
    except InvalidInput as error:
        print(f"Input rejected ({error.rule}): {error}", file=sys.stderr)
        return 1
    except MissingSharedFolderError as error:
        print(error, file=sys.stderr)
        return 1
    except AnalysisException as error:
        print(error.getMessage(), file=sys.stderr)
        return 1
    for title, df in tables.items():
        print(title)
        df.show(options.rows, truncate=40)
    return 0


def _generate(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Write synthetic measurements as CSV."""
    catalog = (
        spark.read.parquet(options.catalog) if options.catalog else demo_catalog(spark)
    )
    results = write_synthetic_csv(
        catalog, options.output, options.seed, options.batches, options.calendar_days
    )
    return {"synthetic_results": results}


def _run(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Validate and analyse a measurement CSV, and write all outputs."""
    settings = {
        "date_format": options.date_format,
        "strict": options.strict,
        "missing_words": options.missing_words,
    }
    totals = run_batch(spark, options.csv, options.output, **settings)
    if options.database:
        PublishedTables(spark, options.output).register_in_catalog(options.database)
    return {"totals": totals}


def _intake(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Validate each CSV file in a folder using its own header, and analyse the valid files."""
    files = CheckedFiles.of_records(
        list_deliveries(spark, options.folder), read_deliveries(spark, options.folder)
    )
    if options.per_file:
        return {"file_outcomes": analyse_each_file(files, options.output)}
    return {"analysed_results": combine_valid_files(files, options.output)}


def _sql(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Run SQL reports over published tables, and write the results to the same folder."""
    PublishedTables(spark, options.published).register_views()
    script = (
        Path(options.file).read_text(encoding="utf-8")
        if options.file
        else standard_reports()
    )
    return run_reports(spark, script, options.published)


def _review(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Show dashboard panels for published tables, filtered by product and status."""
    panels = review_panels(
        PublishedTables(spark, options.published), options.products, options.statuses
    )
    if options.export:
        write_csv(panels["selected_results"], f"{options.export}/selected_results_csv")
    return panels


def _lookup(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Show one batch from published tables."""
    return {
        "batch": PublishedTables(spark, options.published).batch(
            options.product, options.batch
        )
    }


def _query(spark: SparkSession, options: argparse.Namespace) -> DisplayTables:
    """Run a named query or job over a data folder."""
    query = named_queries()[options.name]
    kwargs = {
        "output_dir": options.output,
        "pacing": TriggerConfig(interval=options.interval),
    }
    df = query.run(
        spark,
        options.data,
        **{name: value for name, value in kwargs.items() if query.accepts(name)},
    )
    return {
        options.name: (
            replace_table(df, f"{options.output}/{options.name}_result")
            if options.output
            else df
        )
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="assaylens", description="Quality-control analytics for assay results."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of each result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., DisplayTables], **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(command=handler)
        return subparser

    generate = add_command("generate", _generate)
    generate.add_argument("output", help="folder that gets synthetic_results_csv")
    generate.add_argument(
        "--catalog",
        help="Parquet product catalog; two demonstration products without it",
    )
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)
    generate.add_argument(
        "--batches",
        type=int,
        default=DEFAULT_BATCHES_PER_PRODUCT,
        help="batches per product",
    )
    generate.add_argument(
        "--calendar-days",
        type=int,
        help="start the test dates over after this many days",
    )

    run = add_command("run", _run)
    run.add_argument(
        "csv", help="a headed CSV file, or a folder of files with the same header"
    )
    run.add_argument("output", help="folder for the published tables and exports")
    run.add_argument(
        "--date-format", help="Spark datetime pattern of test_date, if it is not ISO"
    )
    run.add_argument(
        "--missing-words",
        nargs="*",
        default=MISSING_WORDS,
        help="cells that mean null; NA and the like",
    )
    run.add_argument(
        "--database", help="catalog database in which to name the published tables"
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="stop if a product has just one in-spec result",
    )

    intake = add_command("intake", _intake)
    intake.add_argument("folder", help="folder of delivered CSV files")
    intake.add_argument("output", help="folder for the tables")
    intake.add_argument(
        "--per-file",
        action="store_true",
        help="fit limits per file instead of pooling the files",
    )

    sql = add_command("sql", _sql)
    sql.add_argument("published", help="folder of published tables")
    sql.add_argument(
        "--file",
        help="SQL statements separated by semicolons; the standard reports without it",
    )

    review = add_command("review", _review)
    review.add_argument("published", help="folder of published tables")
    review.add_argument("--products", nargs="*", help="all without it")
    review.add_argument(
        "--statuses", nargs="*", help="any of PASS, OOT and OOS; all without it"
    )
    review.add_argument("--export", help="folder that gets selected_results_csv")

    lookup = add_command("lookup", _lookup)
    lookup.add_argument("published", help="folder of published tables")
    lookup.add_argument("product")
    lookup.add_argument("batch")

    queries = named_queries()
    query_help = "\n".join(
        f"{name}\n    {queries[name].summary}" for name in sorted(queries)
    )
    query = add_command(
        "query",
        _query,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the names below"
    )
    query.add_argument("data", help="folder of input tables")
    query.add_argument(
        "--output", help="folder for the job's tables and for the result"
    )
    query.add_argument(
        "--interval",
        help="keep a streaming job running at this interval, such as '1 minute'",
    )
    return parser
