"""Helpers for comparing a query's output with its reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB would assume there are none.
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared within a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.schema.names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        actual_col, expected_col = actual[name], expected[name]
        if name in float_columns:
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=TOLERANCE,
                atol=TOLERANCE,
                equal_nan=True,
            )
            matches = is_close & (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ],
                dtype=bool,
            )
        if not matches.all():
            mismatch_index = int(np.argmin(matches))
            raise AssertionError(
                f"{name} differs in {np.sum(~matches)} rows, such as\n"
                f"{actual.slice(mismatch_index, 1).to_pylist()}\ninstead of\n{expected.slice(mismatch_index, 1).to_pylist()}"
            )
