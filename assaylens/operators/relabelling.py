"""Detect changes to status labels and batch summaries when new or corrected data shifts the control limits."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylens.functions.numeric import FLOAT_TOLERANCE
from assaylens.functions.status import outside_limits, out_of_spec, worst_status
from assaylens.scale.lookup import Lookup
from assaylens.schema import BATCH_TEST_KEY, CONTROL_LOWER, CONTROL_UPPER, RESULT

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

_EXACT_METRICS = (
    "min_assay_pct",
    "max_assay_pct",
    "result_count",
    "oos_count",
    "oot_count",
)
_SUMMARY_METRICS = ("mean_assay_pct", *_EXACT_METRICS, "batch_status")


def find_status_changes(
    results: DataFrame,
    old_limits: Lookup,
    new_limits: Lookup,
    result_before: str = RESULT,
) -> DataFrame:
    """Return the results whose status differs between two sets of limits, with ``status_before`` and ``status_after``.

    A status is null if the product has no limits. Both statuses are computed on the same row, which avoids
    joining the two versions of the table.
    """
    labelled = _with_status(results, old_limits, result_before, "status_before")
    labelled = _with_status(labelled, new_limits, RESULT, "status_after")
    return labelled.where(~F.col("status_before").eqNullSafe(F.col("status_after")))


def _with_status(
    results: DataFrame, limits: Lookup, value_column: str, status_column: str
) -> DataFrame:
    bounds = limits.with_table(
        limits.table.select("product", CONTROL_LOWER, CONTROL_UPPER)
    )
    status = worst_status(
        out_of_spec(value_column),
        outside_limits(value_column, CONTROL_LOWER, CONTROL_UPPER),
    )
    labelled = bounds.attach(results, "left").withColumn(
        status_column, F.when(F.col(CONTROL_LOWER).isNotNull(), status)
    )
    return labelled.drop(CONTROL_LOWER, CONTROL_UPPER)


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two summaries, returning each changed batch test with its new metrics, ``change`` type and old status."""
    old, new = F.col("old"), F.col("new")
    joined = before.select(
        *BATCH_TEST_KEY, F.struct(*_SUMMARY_METRICS).alias("old")
    ).join(
        after.select(*BATCH_TEST_KEY, F.struct(*_SUMMARY_METRICS).alias("new")),
        list(BATCH_TEST_KEY),
        "full",
    )
    mean_changed = (
        F.abs(old["mean_assay_pct"] - new["mean_assay_pct"]) > FLOAT_TOLERANCE
    )
    metrics_changed = reduce(
        or_, (old[name] != new[name] for name in _EXACT_METRICS), mean_changed
    )
    change_type = (
        F.when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(metrics_changed, UPDATED)
    )
    changes = joined.select(
        *BATCH_TEST_KEY,
        "new.*",
        change_type.alias("change"),
        old["batch_status"].alias("status_before")
    )
    return changes.dropna(subset="change")


def apply_summary_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from :func:`summary_changes` to the ``before`` summary."""
    unchanged = before.join(
        changes.select(*BATCH_TEST_KEY), list(BATCH_TEST_KEY), "anti"
    )
    return unchanged.unionByName(
        changes.where(F.col("change") != DELETED).select(*before.columns)
    )
