"""Lineage timestamps and UTC calendar fields, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    replace,
    timestamp_add,
    trunc,
    unix_micros,
    when,
    year,
)

from casemart.schema import CALENDAR_COLUMNS

# Accepted ISO 8601 format: date and time, optional fractional seconds, then Z or a UTC offset.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def get_run_timestamp(run_time: datetime | None = None) -> str:
    """Return the run time (default: now) as an ISO 8601 string in UTC.

    Call once per run so that all rows and retried tasks use the same value.
    """
    if run_time is not None and run_time.tzinfo is None:
        raise ValueError("a run instant needs a time zone")
    return (run_time or datetime.now(timezone.utc)).astimezone(timezone.utc).isoformat()


def parse_stamp(stamp: Column) -> Column:
    """Parse a timestamp string matching `TIMESTAMP_PATTERN`, returning null for invalid input."""
    return when(stamp.rlike(TIMESTAMP_PATTERN), stamp.try_cast("timestamp_ltz"))


def format_stamp(instant: Column) -> Column:
    """Format a timestamp like `get_run_timestamp`: six fractional digits, omitted if all zero."""
    formatted = date_format(
        _to_utc_wall_time(instant), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
    )
    return replace(formatted, lit(".000000"))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_wall_time(instant).cast("date")


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(instant), "month")


def calendar_fields(instant: Column) -> dict[str, Column]:
    """Return the UTC year, month, day and weekday (1 = Sunday), keyed by star schema column name."""
    extractors = (year, month, dayofmonth, dayofweek)
    date_col = utc_date(instant)
    return {
        name: extract(date_col) for name, extract in zip(CALENDAR_COLUMNS, extractors)
    }


def _to_utc_wall_time(instant: Column) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)
