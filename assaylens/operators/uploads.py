"""Parsing and validation of spreadsheet uploads, stored as strings in one table and identified by ``upload_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylens.operators.ordering import result_order
from assaylens.operators.validation import (
    ACCEPTED,
    BAD_REPLICATE,
    BAD_SPEC,
    INVALID_VALUE,
    coerce_types,
    require_columns,
    build_violation_conditions,
    build_violation_report,
)
from assaylens.scale.lookup import Lookup
from assaylens.scale.series import Series
from assaylens.scale.workspace import materialize
from assaylens.schema import MEASUREMENT_COLUMNS, SPEC_LOWER, TYPED_COLUMNS

# Possible outcomes of loading an upload into the stored results.
INVALID = "invalid"
ID_CONFLICT = "id_clash"
LOADED = "loaded"


def parse_cells(uploads: DataFrame) -> DataFrame:
    """Parse each row's date and numeric columns, and flag whether all of them parsed successfully."""
    all_parsed = ~build_violation_conditions()[INVALID_VALUE]
    return coerce_types(uploads).select(
        "row_id", "upload_id", *TYPED_COLUMNS, all_parsed.alias("all_parsed")
    )


def upload_report(uploads: DataFrame) -> DataFrame:
    """Return the violation count for each rule and the verdict, per upload."""
    require_columns(uploads)
    return build_violation_report(coerce_types(uploads), ["upload_id"])


def with_verdicts(uploads: DataFrame) -> DataFrame:
    """Join the upload-level ``verdict`` onto each raw row."""
    verdicts = Lookup.of(
        upload_report(uploads).select("upload_id", "verdict"), ["upload_id"]
    )
    return verdicts.attach(uploads, salt_by=["row_id"])


def get_ordered_accepted_rows(rows_with_verdicts: DataFrame) -> DataFrame:
    """Return the typed rows of accepted uploads, with a zero-based ``position`` within each upload."""
    accepted = coerce_types(
        rows_with_verdicts.where(F.col("verdict") == ACCEPTED).drop("verdict")
    )
    return Series.of(accepted, ["upload_id"], result_order()).numbered("position").rows


def find_key_violations(uploads: DataFrame) -> DataFrame:
    """Find null and duplicate sample ids in each upload. A ``version_count`` of 1 means the rows are identical."""
    versions = uploads.groupBy("upload_id", *MEASUREMENT_COLUMNS).agg(
        F.count("*").alias("copies"), F.min("row_id").alias("first_row_id")
    )
    is_missing_id = F.col("sample_id").isNull()
    return (
        versions.groupBy("upload_id", "sample_id")
        .agg(
            F.when(is_missing_id, "missing").otherwise("repeated").alias("problem"),
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("first_row_id").alias("first_row_id"),
        )
        .where(is_missing_id | (F.col("row_count") > 1))
    )


def find_cell_violations(uploads: DataFrame) -> DataFrame:
    """Return one row per rule violation in each input row, with the raw value of the invalid cell."""
    keys = ["upload_id", "sample_id"]
    duplicate_flags = (
        uploads.dropna(subset="sample_id")
        .groupBy(*keys)
        .agg((F.count("*") > 1).alias("repeated"))
    )
    flagged = Lookup.of(duplicate_flags.where("repeated"), keys).attach(
        uploads, "left", salt_by=["row_id"]
    )
    typed = coerce_types(
        flagged.withColumn("cells", F.struct("sample_id", *TYPED_COLUMNS))
    )

    def build_violation(rule: str, column: str, condition: Column) -> Column:
        raw_value = F.col("cells")[column].alias("cell")
        return F.when(
            condition,
            F.struct(
                F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), raw_value
            ),
        )

    conditions = build_violation_conditions()
    violations = F.array(
        build_violation("missing_id", "sample_id", F.col("sample_id").isNull()),
        build_violation("repeated_id", "sample_id", F.col("repeated")),
        *[
            build_violation(INVALID_VALUE, name, F.col(name).isNull())
            for name in TYPED_COLUMNS
        ],
        build_violation(BAD_SPEC, SPEC_LOWER, conditions[BAD_SPEC]),
        build_violation(BAD_REPLICATE, "replicate", conditions[BAD_REPLICATE]),
    )
    exploded = typed.select(
        "row_id", "upload_id", F.explode(violations).alias("defect")
    )
    return exploded.dropna(subset="defect").select("row_id", "upload_id", "defect.*")


def determine_load_outcomes(
    uploads: DataFrame, stored: DataFrame, prior_conflicts: DataFrame
) -> DataFrame:
    """Determine whether each upload can be appended to ``stored`` without violating ``sample_id`` uniqueness.

    A sample id is owned by its existing stored row, or otherwise by the first valid upload that contains it,
    including uploads rejected for an id conflict in an earlier run (``prior_conflicts``). ``stored`` has an
    ``upload_id`` column, null for rows from other sources, so that an upload loaded by an earlier run does not
    conflict with itself.
    """
    is_valid = (F.col("verdict") == ACCEPTED).alias("valid")
    upload_status = Lookup.of(
        upload_report(uploads).select("upload_id", "row_count", is_valid), ["upload_id"]
    )
    candidates = upload_status.attach(uploads.select("upload_id", "sample_id")).where(
        "valid"
    )
    candidates = candidates.select("upload_id", "sample_id").union(
        prior_conflicts.select("upload_id", "sample_id")
    )
    first_uploads = Lookup.of(
        candidates.groupBy("sample_id").agg(F.min("upload_id").alias("upload_id")),
        ["sample_id"],
    )
    existing_owners = materialize(
        first_uploads.attach(stored.select("sample_id", "upload_id"), "semi")
    )
    owners = existing_owners.union(
        first_uploads.table.join(existing_owners, "sample_id", "anti")
    )
    owned_counts = owners.groupBy("upload_id").agg(F.count("*").alias("owned"))

    conflict_count = F.when(F.col("valid"), F.col("row_count") - F.zeroifnull("owned"))
    return upload_status.table.join(owned_counts, "upload_id", "left").select(
        "upload_id",
        F.when(~F.col("valid"), INVALID)
        .when(conflict_count > 0, ID_CONFLICT)
        .otherwise(LOADED)
        .alias("outcome"),
        "row_count",
        conflict_count.alias("clashing_rows"),
    )
