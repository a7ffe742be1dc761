"""Sort orders for results and batch tests. Each is a total order, so output is deterministic across runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def observation_order() -> list[Column]:
    """Return the sort keys for one product's results on its control chart."""
    return [
        F.asc_nulls_last(name)
        for name in ("test_date", "batch_id", "replicate", "sample_id")
    ]


def result_order() -> list[Column]:
    """Return the sort keys for results in listings and exports: product, then control chart order."""
    return [F.asc_nulls_last("product"), *observation_order()]


def batch_sequence() -> list[Column]:
    """Return the sort keys that order one product's batch tests chronologically."""
    return [F.asc_nulls_last("test_date"), F.asc_nulls_last("batch_id")]


def batch_order() -> list[Column]:
    """Return the sort keys for batch tests in listings and exports."""
    return [F.asc_nulls_last("product"), *batch_sequence()]
