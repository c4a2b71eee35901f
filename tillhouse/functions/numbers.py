"""Division and number formatting expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(value: Column | str) -> Column:
    """Cast a column to double."""
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null when the divisor is 0."""
    return F.try_divide(as_double(dividend), as_double(divisor))


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient if the divisor is positive, otherwise 0."""
    return F.when(as_double(divisor) > 0, ratio(dividend, divisor)).otherwise(0.0)


def integer_quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def percent_label(percent: Column | str) -> Column:
    """Format a percentage with half-even rounding, e.g. ``54.5%``."""
    return F.concat(F.format_number(F.bround(percent, 1), 1), F.lit("%"))


def decimal_label(value: Column | str, places: int = 6) -> Column:
    """Format a number with half-even rounding and no thousands separators, e.g. ``1234.500000``."""
    return F.translate(F.format_number(value, places), ",", "")


def named_label(name: Column | str, label: Column, separator: str = "\n") -> Column:
    """Concatenate a name and its formatted value, e.g. for a pie chart. A null name is omitted."""
    return F.concat_ws(separator, name, label)


def count_label(count: Column | str) -> Column:
    """Format an integer with thousands separators, e.g. ``12,345``."""
    return F.format_number(count, 0)
