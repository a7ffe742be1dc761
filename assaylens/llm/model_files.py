"""Save and load fitted models as small Parquet tables on any file system Spark can write to.

Each model part is stored as one row: arrays in NumPy's ``.npy`` format, other values as JSON. Nothing is pickled,
so loading a model cannot execute arbitrary code.
"""

import io
import json
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_PART = pa.schema(
    {
        "model": pa.string(),
        "part": pa.string(),
        "array": pa.binary(),
        "json": pa.string(),
    }
)


def save_parts(spark: SparkSession, path: str, model: str, **parts: Any) -> None:
    """Write ``parts`` to a new Parquet table at ``path``, tagged with the ``model`` type."""
    rows = [
        {"model": model, "part": name, **_serialise_part(value)}
        for name, value in parts.items()
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows, _PART)).coalesce(1).write.parquet(
        path
    )


def load_parts(spark: SparkSession, path: str, model: str) -> dict[str, Any]:
    """Load the parts written by :func:`save_parts`. Tuples are returned as lists.

    :raises ValueError: if the table does not contain a model of type ``model``.
    """
    parts_df = spark.read.parquet(path)
    rows = (
        parts_df.where(parts_df["model"] == model).collect()
        if parts_df.columns == _PART.names
        else []
    )
    if not rows:
        raise ValueError(f"{path} holds no {model}")
    return {
        row.part: (
            json.loads(row.json)
            if row.array is None
            else np.load(io.BytesIO(row.array))
        )
        for row in rows
    }


def _serialise_part(value: Any) -> dict[str, bytes | str]:
    if not isinstance(value, np.ndarray):
        return {"json": json.dumps(value)}
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return {"array": buffer.getvalue()}
