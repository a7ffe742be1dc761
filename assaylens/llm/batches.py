"""Apply vectorised functions to a DataFrame inside Spark tasks, in Arrow chunks of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from assaylens.llm.texts import sanitised_text

# Intermediate arrays use a few dozen times as much memory as the input text.
CHUNK_BYTES = 2 << 20
# Both the JVM and Python hold several off-heap copies of a batch, so Spark's default size is too large.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    passthrough_columns: Sequence[Column | str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the document texts and return one row per document.

    The output contains ``passthrough_columns`` followed by the columns returned by ``func``, as declared in ``schema``.
    """
    input_df = docs_df.select(
        *passthrough_columns, sanitised_text().alias("_whole_text")
    )
    output_schema = StructType(
        input_df.schema.fields[:-1] + DataType.fromDDL(schema).fields
    )

    def process_batches(batches: Batches) -> Batches:
        for chunk in split_text_batches(batches, chunk_bytes):
            *passthrough_arrays, texts = chunk.columns
            yield pa.RecordBatch.from_arrays(
                [*passthrough_arrays, *func(texts)], output_schema.names
            )

    return map_batches(input_df, process_batches, output_schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a function from this package with ``mapInArrow``. Sets the session's Arrow batch size if it is unset."""
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    add_package_to_worker_path(spark)
    return df.mapInArrow(func, schema)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the workers' ``PYTHONPATH``, as required in local mode.

    On a cluster, install the package or ship it with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def split_text_batches(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of text, which must be the last column."""
    for batch in batches:
        text_sizes = pc.binary_length(batch.columns[-1]).to_numpy()
        chunk_indices = (
            np.cumsum(text_sizes, dtype=np.int64) - text_sizes
        ) // chunk_bytes
        _, starts, lengths = np.unique(
            chunk_indices, return_index=True, return_counts=True
        )
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)


def as_objects(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert an Arrow column without nulls to a Python list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
