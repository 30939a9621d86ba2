"""Wall-clock times without a zone.

Inside a plan a time is a `bigint` of whole seconds since 1970-01-01 00:00:00, and a day is the number of days since
then. Gaps are plain subtractions, and neither the session's time zone nor daylight saving can change a result.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    regexp_extract,
    substring_index,
    translate,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Devices write `yyyy-M-d H:m:s`, padded or not, and may add fractions or a zone, which are ignored.
_TIMESTAMP_PREFIX_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(?![0-9])"
)
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_EPOCH = datetime(1970, 1, 1)
_EPOCH_SQL = f"TIMESTAMP_NTZ '{_EPOCH}'"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_time(text: Column | str) -> Column:
    """The moment that a device's text starts with, or null if it is unreadable or does not exist."""
    return regexp_extract(text, _TIMESTAMP_PREFIX_PATTERN, 0).try_cast("timestamp_ntz")


def parse_date(text: Column | str) -> Column:
    """The date that a text names, or null unless it is exactly a real `yyyy-MM-dd`."""
    return regexp_extract(text, _DATE_PATTERN, 0).try_cast("date")


def to_seconds(timestamp: Column | str) -> Column:
    """A `timestamp_ntz` as whole seconds."""
    return (_to_column(timestamp) - expr(_EPOCH_SQL)).cast("long")


def to_exact_seconds(timestamp: Column | str) -> Column:
    """A `timestamp_ntz` as seconds with their microseconds."""
    return (_to_column(timestamp) - expr(_EPOCH_SQL)).cast("decimal(18, 6)")


def to_timestamp(seconds: Column | str) -> Column:
    """Whole seconds as a `timestamp_ntz`."""
    return expr(_EPOCH_SQL) + _to_column(seconds).cast("interval second")


def period(seconds: Column | str, width: int) -> Column:
    """The number of the period of `width` seconds that a time falls in."""
    return floor(_to_column(seconds) / width)


def day_of(seconds: Column | str) -> Column:
    return period(seconds, DAY)


def hour_start(seconds: Column | str) -> Column:
    """The first second of a time's clock hour."""
    return period(seconds, HOUR) * HOUR


def week_start_day(seconds: Column | str) -> Column:
    """The day on which a time's week starts."""
    day = day_of(seconds)
    return day - pmod(day + _EPOCH.weekday(), lit(7))


def format_time(seconds: Column | str) -> Column:
    """A time as `yyyy-MM-dd HH:mm:ss`."""
    return to_timestamp(seconds).cast("string")


def format_day(day: Column | str) -> Column:
    """A day as `yyyy-MM-dd`."""
    return date_from_unix_date(_to_column(day).cast("int")).cast("string")


def format_date_hour(seconds: Column | str) -> Column:
    """A time's hour as `yyyy-MM-dd_HH`."""
    return translate(substring_index(format_time(seconds), ":", 1), " ", "_")


def parse_epoch_seconds(moment: str | date) -> int:
    """A job argument such as `2024-02-12` or `2024-01-18 09:30:00` as whole seconds."""
    return (datetime.fromisoformat(str(moment)) - _EPOCH) // timedelta(seconds=1)


def parse_epoch_day(moment: str | date) -> int:
    """A job argument such as `2024-02-12` as a day."""
    return parse_epoch_seconds(moment) // DAY


def days_before(run_date: str | date | None, days_ago: int) -> str:
    """The `yyyy-MM-dd` text of the day that lies `days_ago` before the run date, which defaults to today."""
    run_day = date.fromisoformat(str(run_date)) if run_date else date.today()
    return (run_day - timedelta(days=days_ago)).isoformat()
