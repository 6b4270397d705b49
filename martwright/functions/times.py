"""Date and TIMESTAMP_NTZ expressions. All results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    trunc,
    when,
    year,
)

from martwright.functions.columns import ColumnLike, as_column

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_time(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]``, returning null for other formats or invalid timestamps.

    A plain cast would also accept a year alone, padding, fractional seconds and time zones.
    """
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-dd``, returning null for other formats or invalid dates."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def time_literal(value: date | datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def load_timestamp(loaded_at: date | datetime | None = None) -> Column:
    """Return the load's audit timestamp as a literal, so all statements in a job can share it."""
    return time_literal(loaded_at or datetime.now())


def hour_start(ts: ColumnLike) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts to a zoned timestamp."""
    parts = (year(ts), month(ts), day(ts), hour(ts), lit(0), lit(0))
    return make_timestamp_ntz(*parts)


def month_start(ts: ColumnLike) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(ts).cast("date"), "month")


def in_range(ts: ColumnLike, start: date, end: date) -> Column:
    """Check whether a date or timestamp is in ``[start, end)``. Supports partition pruning."""
    ts = as_column(ts)
    return (ts >= lit(start)) & (ts < lit(end))
