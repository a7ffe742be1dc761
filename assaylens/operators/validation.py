"""Input validation. An input passes or fails as a whole, so no laboratory record is silently dropped."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from assaylens.functions.coercion import (
    parse_formatted_timestamp,
    parse_iso_timestamp,
    parse_number,
    parse_precise_timestamp,
)
from assaylens.schema import (
    MEASUREMENT_COLUMNS,
    NUMERIC_COLUMNS,
    SPEC_LOWER,
    SPEC_UPPER,
    TYPED_COLUMNS,
)

# Inclusive range of valid replicate numbers.
REPLICATE_RANGE = (1, 20)

# Verdicts. The rules are listed in the order in which they are checked.
MISSING_COLUMNS = "missing_columns"
EMPTY = "empty"
BAD_SAMPLE_ID = "bad_sample_id"
INVALID_VALUE = "invalid_value"
BAD_SPEC = "bad_spec"
BAD_REPLICATE = "bad_replicate"
ACCEPTED = "accepted"

_ERROR_MESSAGES = {
    EMPTY: "The input is empty",
    BAD_SAMPLE_ID: "Each row needs a unique sample_id: {missing_id_rows} have none, {repeated_id_rows} share one",
    INVALID_VALUE: "Rows with a date or number that is missing or unreadable: {invalid_value_rows}",
    BAD_SPEC: "Rows whose lower spec limit is not below the upper one: {bad_spec_rows}",
    BAD_REPLICATE: "Rows with a replicate number out of range: {bad_replicate_rows}",
}


class InvalidInput(ValueError):
    """Raised when an input fails validation; ``rule`` identifies the violated rule."""

    def __init__(self, rule: str, message: str):
        super().__init__(message)
        self.rule = rule


def validate(rows: DataFrame, date_format: str | None = None) -> DataFrame:
    """Return typed ``rows``, keeping extra columns, or raise :class:`InvalidInput` for the first violated rule.

    All rules are checked in one pass over the input. Replicate numbers are cast to integers if none is fractional.
    """
    typed = parse_input(rows, date_format)
    counts = _count_violations(
        typed,
        [],
        {**build_violation_conditions(), "fractional": F.col("replicate") % 1 != 0},
    )
    report = counts.withColumn("verdict", _verdict()).first()
    if report.verdict != ACCEPTED:
        raise InvalidInput(
            report.verdict, _ERROR_MESSAGES[report.verdict].format(**report.asDict())
        )
    return (
        typed
        if report.fractional_rows
        else typed.withColumn("replicate", F.col("replicate").cast("int"))
    )


def parse_input(rows: DataFrame, date_format: str | None = None) -> DataFrame:
    """Check required columns and coerce types. Date strings are ISO unless ``date_format`` gives a Spark pattern."""
    require_columns(rows)
    if date_format:
        return coerce_types(
            rows, lambda text: parse_formatted_timestamp(text, date_format)
        )
    return coerce_types(rows, parse_precise_timestamp)


def require_columns(rows: DataFrame) -> None:
    """Raise :class:`InvalidInput` if any measurement column is missing. Names must match exactly."""
    missing_columns = sorted(set(MEASUREMENT_COLUMNS) - set(rows.columns))
    if missing_columns:
        raise InvalidInput(
            MISSING_COLUMNS, f"Missing required columns: {', '.join(missing_columns)}"
        )


def require_unique_samples(rows: DataFrame) -> None:
    """Raise :class:`InvalidInput` if a ``sample_id`` is null or duplicated."""
    counts = _count_violations(rows, [], {}).first()
    if counts.missing_id_rows or counts.repeated_id_rows:
        raise InvalidInput(
            BAD_SAMPLE_ID, _ERROR_MESSAGES[BAD_SAMPLE_ID].format(**counts.asDict())
        )


def coerce_types(
    rows: DataFrame, parse_date: Callable[[Column], Column] = parse_iso_timestamp
) -> DataFrame:
    """Coerce the date and numeric columns from any input type. Unparseable values and NaN become null.

    An integral replicate column keeps its type; all other numeric columns become doubles.
    """
    if isinstance(
        rows.schema["test_date"].dataType, (DateType, TimestampType, TimestampNTZType)
    ):
        cast_exprs = {"test_date": F.col("test_date").cast("timestamp_ntz")}
    else:
        cast_exprs = {"test_date": parse_date(F.col("test_date").cast("string"))}
    for name in NUMERIC_COLUMNS:
        source_type = rows.schema[name].dataType
        if not isinstance(source_type, NumericType):
            cast_exprs[name] = parse_number(F.col(name).cast("string"))
        elif name != "replicate" or not isinstance(source_type, IntegralType):
            cast_exprs[name] = F.nanvl(F.col(name).cast("double"), F.lit(None))
    return rows.withColumns(cast_exprs)


def build_violation_conditions() -> dict[str, Column]:
    """Map each row-level rule to a condition that is true when a typed row violates it."""
    return {
        INVALID_VALUE: reduce(or_, (F.col(name).isNull() for name in TYPED_COLUMNS)),
        BAD_SPEC: F.col(SPEC_LOWER) >= F.col(SPEC_UPPER),
        BAD_REPLICATE: ~F.col("replicate").between(*REPLICATE_RANGE),
    }


def first_violated_rule(conditions: dict[str, Column]) -> Column:
    """Return the name of the first rule whose violation condition is true, or ``accepted`` if none is."""
    return F.coalesce(
        *[F.when(condition, rule) for rule, condition in conditions.items()],
        F.lit(ACCEPTED),
    )


def build_violation_report(
    typed: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that violate each rule and add a ``verdict``, for each input identified by ``group_keys``."""
    return _count_violations(
        typed, group_keys, build_violation_conditions()
    ).withColumn("verdict", _verdict())


def _verdict() -> Column:
    return first_violated_rule(
        {
            EMPTY: F.col("row_count") == 0,
            BAD_SAMPLE_ID: F.col("missing_id_rows") + F.col("repeated_id_rows") > 0,
            **{
                rule: F.col(f"{rule}_rows") > 0
                for rule in (INVALID_VALUE, BAD_SPEC, BAD_REPLICATE)
            },
        }
    )


def _count_violations(
    rows: DataFrame, group_keys: Sequence[str], conditions: dict[str, Column]
) -> DataFrame:
    """Count violations per sample and then per input, to avoid skew from a large input or a heavily duplicated id."""
    sample_counts = rows.groupBy(*group_keys, "sample_id").agg(
        F.count("*").alias("copies"),
        *[F.count_if(condition).alias(rule) for rule, condition in conditions.items()],
    )
    rows_per_id = F.col("copies")
    is_missing_id = F.col("sample_id").isNull()
    count_exprs = {
        "row_count": rows_per_id,
        "missing_id_rows": F.when(is_missing_id, rows_per_id),
        "repeated_id_rows": F.when(~is_missing_id & (rows_per_id > 1), rows_per_id),
        **{f"{rule}_rows": F.col(rule) for rule in conditions},
    }
    return sample_counts.groupBy(*group_keys).agg(
        *[F.zeroifnull(F.sum(expr)).alias(name) for name, expr in count_exprs.items()]
    )
