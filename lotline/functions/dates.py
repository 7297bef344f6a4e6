"""Date and calendar expressions that are independent of the session time zone."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    month,
    timestamp_add,
    trunc,
    unix_seconds,
    weekday,
    when,
    year,
)

# The default reporting calendar.
CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2026, 12, 31)

_SECONDS_PER_DAY = 86_400


class Calendar(NamedTuple):
    """The inclusive date range covered by reports."""

    first_day: date = CALENDAR_START
    last_day: date = CALENDAR_END

    def has(self, date_column: str) -> Column:
        return col(date_column).between(self.first_day, self.last_day)

    def day(self, date_column: str) -> Column:
        """Return the date if it is within the calendar, otherwise null. This avoids a join with ``dim_date``."""
        return when(self.has(date_column), col(date_column))


def date_key(date_column: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return (
        year(date_column) * 10_000 + month(date_column) * 100 + dayofmonth(date_column)
    )


def month_start(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_column, "month")


def month_index(date_column: Column | str) -> Column:
    """Return a month index that is continuous across years, for window frames that span calendar months."""
    return year(date_column) * 12 + month(date_column)


def is_weekend(date_column: Column | str) -> Column:
    return weekday(date_column) >= 5


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("second", unix_seconds(timestamp), epoch).cast("string")
