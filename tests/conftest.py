import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from assaylens import build_session
from assaylens.catalog import named_queries
from tests.awkward_tables import write_edge_case_tables
from tests.sessions import physical_plan, run_cases_concurrently, large_scale_session


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder of sample tables within TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Retain enough history for tests that check their stages' input row metrics.
        "spark.ui.retainedJobs": "3000",
        "spark.ui.retainedStages": "20000",
        # Use a time zone with DST transitions, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_out(spark) -> SparkSession:
    return large_scale_session(spark)


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("sample"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def folders(sample_dir, awkward_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="session", autouse=True)
def answers(request, spark, folders):
    """Compute results and physical plans for the requested named queries in the background while other tests run."""
    queries = named_queries()

    def run_query(name, tables):
        session = (
            large_scale_session(spark) if tables == "awkward" else spark.newSession()
        )
        df = queries[name].run(session, folders[tables])
        return df.toArrow(), physical_plan(df)

    yield from run_cases_concurrently(request, run_query)
