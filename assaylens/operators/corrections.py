"""Apply corrections to results while keeping an audit trail of earlier values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylens.functions.status import out_of_spec
from assaylens.operators.analysis import Analysis
from assaylens.operators.relabelling import find_status_changes
from assaylens.scale.lookup import Lookup
from assaylens.scale.ranking import get_latest_rows
from assaylens.scale.series import Series
from assaylens.scale.workspace import materialize
from assaylens.schema import RESULT, SPEC_LOWER, SPEC_UPPER

# If a sample has several corrections, the last in this sort order takes precedence.
CORRECTION_ORDER = ("corrected_at", "correction_id")
CORRECTED_RESULT = "corrected_result_pct"


def has_value() -> Column:
    """Return whether the corrected result is neither null nor NaN."""
    return F.col(CORRECTED_RESULT).isNotNull() & ~F.isnan(CORRECTED_RESULT)


def filter_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return corrections that have a sample ID and a value, dropping free-text columns."""
    valid = corrections.where(F.col("sample_id").isNotNull() & has_value())
    return valid.select("sample_id", CORRECTED_RESULT, *CORRECTION_ORDER)


def override_results(results: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Overwrite the results of a few samples by ID, without an audit trail. Unknown samples are ignored."""
    overrides = [
        F.when(F.col("sample_id") == sample_id, value)
        for sample_id, value in values.items()
    ]
    return results.withColumn(RESULT, F.coalesce(*overrides, F.col(RESULT)))


def init_correction_columns(results: DataFrame) -> DataFrame:
    """Add the audit columns used by :func:`with_corrections`."""
    return results.withColumns(
        {
            "original_result_pct": F.col(RESULT),
            "correction_id": F.lit(None).cast("long"),
            "corrected_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


def with_corrections(
    results_with_audit: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Apply each sample's latest correction, unless a newer one has already been applied.

    This is idempotent, and incremental loads can be applied in any order with the same outcome.
    """
    latest = get_latest_rows(
        filter_valid_corrections(corrections), ["sample_id"], CORRECTION_ORDER
    )
    incoming = latest.select(
        "sample_id",
        *[F.col(name).alias(f"offered_{name}") for name in latest.columns[1:]],
    )
    incoming_sort_key = F.struct(
        *[F.col(f"offered_{name}").alias(name) for name in CORRECTION_ORDER]
    )
    # Nulls sort first in a struct, so uncorrected rows accept any correction and unmatched rows are never updated.
    is_newer = incoming_sort_key > F.struct(*CORRECTION_ORDER)
    sources = {RESULT: CORRECTED_RESULT, **{name: name for name in CORRECTION_ORDER}}
    updates = {
        name: F.when(is_newer, F.col(f"offered_{source}")).otherwise(F.col(name))
        for name, source in sources.items()
    }
    joined = Lookup.of(incoming, ["sample_id"]).attach(
        results_with_audit, "left", few_match=True
    )
    return joined.withColumns(updates).drop(*incoming.columns[1:])


def ineffective_corrections(corrections: DataFrame, results: DataFrame) -> DataFrame:
    """Return the corrections that cannot be applied, with the reason in ``problem``."""
    corrected_ids = Lookup.of(corrections.select("sample_id").distinct(), ["sample_id"])
    samples = results.select("sample_id", F.lit(True).alias("known"))
    matched_samples = corrected_ids.with_table(
        corrected_ids.attach(samples, "semi", few_match=True)
    )
    problem = F.when(~has_value(), "no_value").when(
        F.col("known").isNull(), "unknown_sample"
    )
    joined = matched_samples.attach(corrections, "left", salt_by=["correction_id"])
    return joined.withColumn("problem", problem).drop("known").dropna(subset="problem")


def find_correction_status_changes(
    results: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the samples whose status changes after applying the corrections and refitting the limits."""
    corrected = with_corrections(init_correction_columns(results), corrections)
    changes = find_status_changes(
        corrected,
        Analysis.fit(results).limits,
        Analysis.fit(corrected).limits,
        result_before="original_result_pct",
    )
    return changes.select(
        "sample_id",
        "product",
        F.col("original_result_pct").alias("result_before"),
        F.col(RESULT).alias("result_after"),
        "status_before",
        "status_after",
        F.col("correction_id").isNotNull().alias("was_corrected"),
    )


def build_version_history(results: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build each result's SCD Type 2 history with validity intervals. Version 0 is the stored value.

    A correction that repeats the current value does not create a new version.
    """
    samples = results.select("sample_id", RESULT, SPEC_LOWER, SPEC_UPPER)
    revisions = materialize(
        _get_revisions(samples, filter_valid_corrections(corrections))
    )
    originals = samples.withColumn("version", F.lit(0))
    end_times = revisions.select(
        "sample_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    versions = originals.unionByName(revisions, allowMissingColumns=True).withColumn(
        "is_oos", out_of_spec()
    )
    history = Lookup.of(end_times, ["sample_id", "version"]).attach(versions, "left")
    return history.select(
        "sample_id",
        "version",
        "correction_id",
        RESULT,
        "valid_from",
        "valid_to",
        "is_oos",
    )


def _get_revisions(samples: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the corrections that change their sample's value, with versions numbered from 1."""
    corrected_ids = Lookup.of(corrections.select("sample_id").distinct(), ["sample_id"])
    corrected_samples = Lookup.of(corrected_ids.attach(samples, "semi"), ["sample_id"])
    lagged = Series.of(corrections, ["sample_id"], CORRECTION_ORDER).lagged(
        {"value_before": (CORRECTED_RESULT, 1)}
    )
    changes = lagged.joined(corrected_samples).rows.where(
        F.col(CORRECTED_RESULT) != F.coalesce("value_before", RESULT)
    )
    numbered = Series.of(changes, ["sample_id"], CORRECTION_ORDER).numbered(
        "version", start=1
    )
    return numbered.rows.select(
        "sample_id",
        F.col(CORRECTED_RESULT).alias(RESULT),
        SPEC_LOWER,
        SPEC_UPPER,
        F.col("version").cast("int"),
        "correction_id",
        F.col("corrected_at").alias("valid_from"),
    )
