"""Parse string columns into typed values. Malformed values become null and never fail the job.

Spark's casts are too permissive for laboratory records: they accept ``2024-03`` as a date
and ``99.7f`` or ``0x1p3`` as numbers. Each value must therefore match a pattern before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylens.functions.clock import from_micros

_ASCII_SPACE = " \t\n\r\f\v"
_NUMBER = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))"
)
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION = r"\.[0-9]{1,6}"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_ASCII_SPACE))


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(
        text.rlike(rf"\A\s*+{pattern}\s*+\z"), _trimmed(text).try_cast(data_type)
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent, ``inf`` or ``infinity``. Each may have a sign."""
    return _cast_if_matches(text, _NUMBER, "double")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` with optional `` HH:MM:SS`` or ``THH:MM:SS``. The time defaults to midnight."""
    return _cast_if_matches(text, f"{_DAY}(?:{_TIME})?", "timestamp_ntz")


def parse_precise_timestamp(text: Column) -> Column:
    """Parse like :func:`parse_iso_timestamp`, also accepting the fractional seconds that exports may contain."""
    return _cast_if_matches(
        text, f"{_DAY}(?:{_TIME}(?:{_FRACTION})?)?", "timestamp_ntz"
    )


def parse_formatted_timestamp(text: Column, pattern: str) -> Column:
    """Parse a local timestamp using a Spark datetime ``pattern`` such as ``dd.MM.yyyy``."""
    # Parse as UTC so that times in a daylight saving gap of the session time zone are not shifted.
    utc_timestamp = F.try_to_timestamp(
        F.concat(_trimmed(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )
    return from_micros(F.unix_micros(utc_timestamp))
