"""Date keys and durations for timezone-naive timestamps.

Several Spark functions first convert these timestamps to the session time zone, which shifts values
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.settings import Period


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_period(time: Column | str, period: Period) -> Column:
    """Check whether ``time`` is in the period. A fully unbounded period also matches nulls."""
    condition = F.lit(True)
    if period.start is not None:
        condition &= _to_column(time) >= timestamp_literal(period.start)
    if period.end is not None:
        condition &= _to_column(time) <= timestamp_literal(period.end)
    return condition


def day_of(time: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(time).cast("date")


def month_of(time: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(day_of(time), "month")


def month_start_epoch_day(time: Column | str) -> Column:
    """Return the month start in Unix epoch days, which supports any year, unlike a Python date."""
    return F.unix_date(month_of(time))


def day_label(time: Column | str) -> Column:
    """Format the date as a string, e.g. ``2022-10-31``."""
    return day_of(time).cast("string")


def month_label(time: Column | str) -> Column:
    """Format the month as a string, e.g. ``2022-10``."""
    return F.date_format(month_of(time), "yyyy-MM")


def month_name(time: Column | str) -> Column:
    """Return the abbreviated English month name, e.g. ``Oct``."""
    return F.date_format(month_of(time), "MMM")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (_to_column(end) - _to_column(start)).cast("long")


def full_days_between(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour periods (not calendar days) from ``start`` to ``end``; 36 hours is 1."""
    return (_to_column(end) - _to_column(start)).cast("interval day").cast("long")


def time_bucket(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``time``."""
    return F.floor(
        seconds_between(timestamp_literal(datetime.min), time) / bucket_seconds
    )
