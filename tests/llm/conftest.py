import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from assaylens.sources.tables import read_table
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_rows, with_conflicting_columns


def _write_dataset(folder, rows) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    return str(folder)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    return with_conflicting_columns(
        read_table(
            spark,
            _write_dataset(tmp_path_factory.mktemp("odd"), edge_case_rows()),
            "documents",
        )
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    schemas = {
        "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
        "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    }
    for table, fields in schemas.items():
        pq.write_table(pa.schema(fields).empty_table(), folder / f"{table}.parquet")
    return _write_dataset(folder, [])
