"""Strict parsers that convert raw CSV fields to typed values.

Spark's casts are lenient: they trim whitespace and accept exponents, date-only values and time zone
offsets. Loads must reject these, so each parser validates the format before casting.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Accepted formats. A timestamp may have a " UTC" suffix, which is ignored.
_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?(?: UTC)?"
)
_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?\d++(?:\.\d++)?"
_UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


@dataclass(frozen=True)
class FieldType:
    """A Spark data type and its parser, which returns null for invalid input."""

    data_type: DataType
    convert: Callable[[Column], Column]


def _full_match(raw: Column, pattern: str) -> Column:
    return raw.rlike(rf"\A{pattern}\z")


def _numeric_field_type(data_type: DataType, pattern: str) -> FieldType:
    return FieldType(
        data_type,
        lambda raw: F.when(_full_match(raw, pattern), raw.try_cast(data_type)),
    )


def _parse_timestamp(raw: Column) -> Column:
    return F.when(
        _full_match(raw, _TIMESTAMP_PATTERN),
        F.substring_index(raw, " ", 2).try_cast("timestamp_ntz"),
    )


def _parse_uuid(raw: Column) -> Column:
    # ``lower`` would make each executor spend seconds building Unicode case tables.
    lowercased = F.translate(raw, "ABCDEF", "abcdef")
    return F.when(_full_match(raw, _UUID_PATTERN), raw).when(
        _full_match(raw, f"(?i){_UUID_PATTERN}"), lowercased
    )


def decimal(precision: int, scale: int = 2) -> FieldType:
    """Create a field type for plain decimals, rounded half away from zero to ``scale`` places."""
    return _numeric_field_type(DecimalType(precision, scale), _DECIMAL_PATTERN)


def text(max_length: int) -> FieldType:
    """Create a field type that accepts strings of up to ``max_length`` code points unchanged."""
    return FieldType(StringType(), lambda raw: F.when(F.length(raw) <= max_length, raw))


TIME = FieldType(TimestampNTZType(), _parse_timestamp)
INTEGER = _numeric_field_type(LongType(), _INTEGER_PATTERN)
UUID = FieldType(StringType(), _parse_uuid)
