"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    last_day,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

from tallyward.functions.columns import ColumnOrName, column
from tallyward.functions.text import matches_whole

_EPOCH = date(1970, 1, 1)
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def start_of_day(day: date) -> Column:
    """Return the start of a day as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a date or ``timestamp_ntz`` to a date."""
    return column(timestamp).cast("date")


def format_date(timestamp: ColumnOrName) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return to_calendar_date(timestamp).cast("string")


def month_key(timestamp: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``. Avoids ``date_format``, which uses the session time zone."""
    return substring_index(format_date(timestamp), "-", 2)


def is_on_or_before(timestamp: ColumnOrName, end_date: date) -> Column:
    """Check whether a ``timestamp_ntz`` falls on or before ``end_date``.

    The column is compared without casting it to a date, to allow predicate pushdown.
    """
    return column(timestamp) < start_of_day(end_date + timedelta(days=1))


def is_in_month(date_col: ColumnOrName, month: str) -> Column:
    """Check whether a date is in a ``yyyy-MM`` month, using a range to allow predicate pushdown."""
    month_start = lit(date.fromisoformat(f"{month}-01"))
    return column(date_col).between(month_start, last_day(month_start))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; return null if invalid."""
    return when(matches_whole(text, _DATE_PATTERN), column(text).try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; return null if invalid."""
    return when(
        matches_whole(text, _TIMESTAMP_PATTERN), column(text).try_cast("timestamp_ntz")
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC.

    Using the offset from the epoch is correct even during a daylight-saving overlap in the session
    time zone, where ``convert_timezone`` is off by an hour.
    """
    return _from_epoch_micros(unix_micros(column(timestamp)))


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a time-zone-aware timestamp to the UTC hour, as a ``timestamp_ntz``."""
    micros = unix_micros(column(timestamp))
    return _from_epoch_micros(micros - pmod(micros, lit(3_600_000_000)))


def from_epoch_nanos(nanos: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a ``timestamp_ntz``, rounding down to the microsecond."""
    nanos = column(nanos)
    return _from_epoch_micros(
        call_function("div", nanos - pmod(nanos, lit(1000)), lit(1000))
    )


def _from_epoch_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, start_of_day(_EPOCH))
