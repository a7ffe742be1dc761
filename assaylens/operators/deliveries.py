"""Parse and validate delivered CSV files with per-file headers, given as whole ``content`` or one row per record."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylens.functions.csv_text import (
    first_record,
    null_if_missing,
    split_fields,
    split_records,
)
from assaylens.functions.numeric import integer_divide
from assaylens.operators.validation import (
    ACCEPTED,
    EMPTY,
    MISSING_COLUMNS,
    coerce_types,
    build_violation_report,
)
from assaylens.scale.lookup import Lookup
from assaylens.scale.workspace import materialize
from assaylens.schema import MEASUREMENT_COLUMNS

RECORD_COLUMNS = (*MEASUREMENT_COLUMNS, "remarks")
# Adjacent records are similar, so they compress much better when shuffled and stored together.
_RECORDS_PER_CHUNK = 256


def _parse_header() -> Column:
    return split_fields(first_record(F.col("content")))


def _get_column_positions() -> Column:
    """Return the zero-based header position of each of the ``RECORD_COLUMNS``, or -1 if it is missing."""
    expected_columns = F.array(*[F.lit(name) for name in RECORD_COLUMNS])
    return F.transform(
        expected_columns, lambda name: F.array_position("header", name).cast("int") - 1
    ).alias("places")


def _extract_fields(records: DataFrame) -> DataFrame:
    """Split each record's ``text`` into fields and select them by the column positions in ``places``."""
    field_columns = [
        null_if_missing(F.get("fields", F.col("places")[index])).alias(name)
        for index, name in enumerate(RECORD_COLUMNS)
    ]
    parsed = records.withColumn("fields", split_fields(F.col("text")))
    return parsed.select("file_id", F.col("record_no").cast("long"), *field_columns)


def scan_records(files: DataFrame) -> DataFrame:
    """Parse each file's records into string columns using that file's header.

    Columns missing from the header, fields missing from a short record and missing-value markers become null.
    """
    with_positions = files.withColumn("header", _parse_header()).select(
        "file_id", _get_column_positions(), "content"
    )
    # Only record splitting runs per file. Repartitioning distributes the remaining work, so that
    # one very large file does not create a straggler task.
    return _extract_fields(
        with_positions.select(
            "file_id",
            "places",
            F.posexplode(split_records(F.col("content"))).alias("record_no", "text"),
        )
        .where(F.col("record_no") > 0)
        .repartition("file_id", integer_divide(F.col("record_no"), _RECORDS_PER_CHUNK))
    )


def find_missing_columns(files: DataFrame) -> DataFrame:
    """Return the count and names of the measurement columns missing from each file's header."""
    required = F.array(*[F.lit(name) for name in MEASUREMENT_COLUMNS])
    missing = files.select(
        "file_id",
        F.sort_array(F.array_except(required, _parse_header())).alias("names"),
    )
    return missing.select(
        "file_id",
        F.size("names").alias("missing_count"),
        F.array_join("names", ",").alias("missing_columns"),
    )


@dataclass(frozen=True)
class CheckedFiles:
    """Delivered files, each validated as a unit. For pre-split files, ``texts`` holds the raw records."""

    files: DataFrame
    records: DataFrame
    verdicts: Lookup
    texts: DataFrame | None = None

    @classmethod
    def of(cls, files: DataFrame) -> "CheckedFiles":
        """Parse the files, materialize the typed records and validate each file."""
        records = materialize(coerce_types(scan_records(files)))
        return cls(files, records, _validate_files(files, records))

    @classmethod
    def of_records(cls, files: DataFrame, texts: DataFrame) -> "CheckedFiles":
        """Like :meth:`of`, for files of any size given as rows of ``file_id``, zero-based ``record_no`` and ``text``."""
        header_rows = texts.where("record_no = 0").select(
            "file_id", F.col("text").alias("content")
        )
        headers = materialize(
            files.select("file_id").join(header_rows, "file_id", "left")
        )
        positions = Lookup.of(
            headers.withColumn("header", _parse_header()).select(
                "file_id", _get_column_positions()
            ),
            ["file_id"],
        )
        records = materialize(
            coerce_types(
                _extract_fields(
                    positions.attach(
                        texts.where("record_no > 0"), salt_by=["record_no"]
                    )
                )
            )
        )
        return cls(files, records, _validate_files(headers, records), texts)

    @property
    def accepted_records(self) -> DataFrame:
        """The typed records of the files that passed validation."""
        with_verdicts = self.verdicts.attach(self.records, salt_by=["record_no"])
        return with_verdicts.where(F.col("verdict") == ACCEPTED).drop("verdict")

    @property
    def rejected_files(self) -> DataFrame:
        """The raw files that failed validation, each with its first violated rule."""
        return self.verdicts.attach(self.files, salt_by=["file_id"]).where(
            F.col("verdict") != ACCEPTED
        )

    @property
    def rejected_texts(self) -> DataFrame:
        """The raw records (``texts``) of the rejected files, including headers."""
        return self.verdicts.attach(self.texts, salt_by=["record_no"]).where(
            F.col("verdict") != ACCEPTED
        )


def _validate_files(files: DataFrame, records: DataFrame) -> Lookup:
    """Compute each file's ``verdict`` from its typed records and the header at the start of its ``content``."""
    verdict = F.when(F.col("missing_count") > 0, MISSING_COLUMNS).otherwise(
        F.coalesce("verdict", F.lit(EMPTY))
    )
    report = find_missing_columns(files).join(
        build_violation_report(records, ["file_id"]), "file_id", "left"
    )
    return Lookup.of(report.select("file_id", verdict.alias("verdict")), ["file_id"])
