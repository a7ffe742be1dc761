"""Builders for small test input tables."""

from collections.abc import Iterable
from datetime import datetime
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

TEXT = pa.string()
NUMBER = pa.float64()
ID = pa.int64()
TIME = pa.timestamp("us")
MEASUREMENT_FIELDS = {
    "sample_id": TEXT,
    "batch_id": TEXT,
    "product": TEXT,
    "test_date": TIME,
    "replicate": pa.int32(),
    "assay_result_pct": NUMBER,
    "spec_lower_pct": NUMBER,
    "spec_upper_pct": NUMBER,
    "analyst_id": TEXT,
    "instrument_id": TEXT,
}
SCHEMAS = {
    "assay_results": {**MEASUREMENT_FIELDS, "received_at": TIME, "remarks": TEXT},
    "result_feed": {"message_id": ID, **MEASUREMENT_FIELDS, "received_at": TIME},
    "upload_rows": {
        "row_id": ID,
        "upload_id": ID,
        **dict.fromkeys(MEASUREMENT_FIELDS, TEXT),
    },
    "csv_files": {
        "file_id": ID,
        "file_name": TEXT,
        "received_at": TIME,
        "content": TEXT,
    },
    "result_corrections": {
        "correction_id": ID,
        "sample_id": TEXT,
        "corrected_result_pct": NUMBER,
        "corrected_at": TIME,
        "reason": TEXT,
    },
    "batch_requests": {"product": TEXT, "batch_id": TEXT, "requested_at": TIME},
    "investigations": {
        "investigation_id": ID,
        "sample_id": TEXT,
        "root_cause": TEXT,
        "closed_at": TIME,
    },
    "product_catalog": {
        "product": TEXT,
        **dict.fromkeys(
            ("target_pct", "sigma_pct", "spec_lower_pct", "spec_upper_pct"), NUMBER
        ),
    },
    "review_selections": {
        "selection_id": ID,
        "products": pa.list_(TEXT),
        "statuses": pa.list_(TEXT),
    },
}

_sample_numbers = count(1)


def result(value: float | None = 100.0, **changes) -> dict:
    """Build a valid measurement with a unique sample id and specification limits of 90 to 110."""
    return {
        "sample_id": f"S{next(_sample_numbers):06d}",
        "batch_id": "B1",
        "product": "P",
        "test_date": datetime(2024, 3, 1),
        "replicate": 1,
        "assay_result_pct": value,
        "spec_lower_pct": 90.0,
        "spec_upper_pct": 110.0,
        "analyst_id": "A-1",
        "instrument_id": "I-1",
        **changes,
    }


def worked_example() -> list[dict]:
    """Build 21 results whose statistics can be verified by hand.

    P has mean 100.5 and SD 2, so 108 is out of trend; 111 and 89 are out of specification. Q has mean 100 and SD 10.
    """
    batches = [
        ("P", "B1", 1, (100, 100, 100)),
        ("P", "B2", 2, (100, 100, 100)),
        ("P", "B3", 3, (100, 100, 100)),
        ("P", "B4", 4, (100, 108, 100)),
        ("P", "B5", 5, (100, 100, 111)),
        ("P", "B6", 6, (89, 100, 100)),
        ("Q", "B7", 1, (90, 100, 110)),
    ]
    return [
        result(
            float(value),
            sample_id=f"{batch_id}-{replicate}",
            batch_id=batch_id,
            product=product,
            test_date=datetime(2024, 3, day),
            replicate=replicate,
            instrument_id=f"I-{replicate}",
        )
        for product, batch_id, day, values in batches
        for replicate, value in enumerate(values, start=1)
    ]


def make_multi_product_results(num_products: int = 1000) -> list[dict]:
    """Build three results per product, interleaved so that adjacent rows never share control limits."""
    rng = Random(0)
    return [
        result(rng.uniform(95, 105), product=f"P{i % num_products}")
        for i in range(3 * num_products)
    ]


def as_text(row: dict) -> dict:
    """Convert a row's measurement fields to strings, as in a spreadsheet, preserving nulls."""
    return {
        name: None if row[name] is None else str(row[name])
        for name in MEASUREMENT_FIELDS
    }


def make_arrow_table(rows: Iterable[dict], table: str = "assay_results") -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table]))


def make_df(
    spark: SparkSession, rows: Iterable[dict], table: str = "assay_results"
) -> DataFrame:
    arrow_table = make_arrow_table(rows, table)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables to ``folder`` as Parquet files and return its path."""
    folder.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(rows, table), folder / f"{table}.parquet")
    return str(folder)


def stored_rows(data_dir: str, table: str = "assay_results") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def meets_spec(row: dict) -> bool:
    return row["spec_lower_pct"] <= row["assay_result_pct"] <= row["spec_upper_pct"]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order and optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
