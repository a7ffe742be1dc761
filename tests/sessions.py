"""Helpers to force large-scale code paths on small tables, run test cases concurrently and track stage metrics."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from inspect import signature
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from assaylens.scale.lookup import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING


def large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session that disables broadcast joins, salts hot keys and splits every series into multiple blocks."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set(ROWS_PER_TASK_SETTING, "25")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    # Disable codegen: compiling each stage takes longer than interpreting it over a few rows.
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    session.conf.set("spark.sql.codegen.factoryMode", "NO_CODEGEN")
    return session


def run_cases_concurrently(
    request, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case`` with the parameters of each selected test that uses the calling fixture, and yield the futures.

    Query planning dominates Spark's runtime on small tables, so running a few cases concurrently is much faster.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in signature(item.function).parameters
    ]
    cases = [item.callspec.params for item in test_items]
    pool = ThreadPoolExecutor(4)
    yield {
        tuple(case[name] for name in sorted(case)): pool.submit(run_case, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def track_rows_scanned(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track rows read from files per stage, for this thread and its worker threads. The list is populated on exit."""
    return stage_figures(spark, lambda stage: stage.inputRecords())


def track_rows_shuffled(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle records written per stage. See :func:`track_rows_scanned`."""
    return stage_figures(spark, lambda stage: stage.shuffleWriteRecords())


def track_bytes_shuffled(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle bytes written per stage. See :func:`track_rows_shuffled`."""
    return stage_figures(spark, lambda stage: stage.shuffleWriteBytes())


@contextmanager
def stage_figures(spark: SparkSession, figure: Callable) -> Iterator[list[int]]:
    """Yield a list, populated on exit with the ``figure`` metric of each stage run by this thread and its worker threads."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    metrics = []
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = sc._jsc.sc().statusStore()
    as_java = sc._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    jobs = [
        job
        for job in as_java(status_store.jobsList(None))
        if job.jobTags().contains(job_tag)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in as_java(job.stageIds())}
    metrics += [
        figure(status_store.lastStageAttempt(stage_id)) for stage_id in stage_ids
    ]
