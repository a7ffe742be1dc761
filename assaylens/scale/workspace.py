"""Where intermediate results live: the shared folder named by ``spark.checkpoint.dir``."""

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from assaylens.sources.folders import resolve

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "ASSAYLENS_SCRATCH_DIR"
_MAX_CONCURRENT_ACTIONS = 8


class MissingSharedFolderError(RuntimeError):
    """Raised when no folder is configured for intermediate results."""


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which must be accessible to all executors and survive executor loss.

    In local mode, fall back to the ``ASSAYLENS_SCRATCH_DIR`` environment variable if no folder is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] == "local":
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE)
    if not folder:
        raise MissingSharedFolderError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach, "
            f"or on a single machine the environment variable {LOCAL_FOLDER_VARIABLE}"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for compression and column pruning."""
    return LoopState().advance(rows)


def reuse_shuffles(rows: DataFrame) -> DataFrame:
    """Run the shuffle stages of ``rows`` now so that later actions reuse the shuffle files.

    Unlike :func:`materialize`, this stores no extra copy. Lineage is preserved, so Spark can recompute lost files.
    """
    # Spark reuses a shuffle only across actions on the same RDD. ``rows.rdd`` would serialize rows through Python.
    spark = rows.sparkSession
    jvm_rdd = rows._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            jvm_rdd, rows._jdf.schema(), False
        ),
        spark,
    )


class LoopState:
    """State of an iterative self-join, stored as a single table in the shared folder.

    A checkpoint inherits the planner's size estimate, which every self-join squares, until planning takes
    longer than execution. Writing a table resets the estimate to the actual size.
    """

    def __init__(self):
        self._written: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the new state, delete the previous state's table and return the stored rows."""
        spark = rows.sparkSession
        previous_path = self._written
        path = f"{get_shared_folder(spark)}/tables/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        self._written = path
        if previous_path:
            file_system, hadoop_path = resolve(spark, previous_path)
            file_system.delete(hadoop_path, True)
        return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Wait for all actions to finish, then return their results or raise the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
