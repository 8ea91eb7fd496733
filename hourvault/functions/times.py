"""Column expressions for event times, hourly file names and hour arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times arrive as ISO-8601 UTC text, e.g. 2025-02-10T13:04:05Z.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# Hourly archive files are named <yyyy-MM-dd>-<hour without padding>.json.gz.
FILE_NAME_PATTERN = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json"
# Open end of a type-2 validity interval.
OPEN_END = "9999-12-31 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Event time text -> timestamp; NULL when absent or not a valid time (never raises)."""
    return F.try_to_timestamp(_col(text), F.lit(EVENT_TIME_FORMAT))


def hour_of(ts: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour."""
    return F.date_trunc("hour", _col(ts))


def file_date(name: Column | str) -> Column:
    """Date named by an hourly file name; NULL if it names none."""
    return F.try_to_timestamp(F.regexp_extract(_col(name), FILE_NAME_PATTERN, 1), F.lit("yyyy-MM-dd")).cast("date")


def file_hour(name: Column | str) -> Column:
    """Hour named by an hourly file name (unpadded hour)."""
    c = _col(name)
    day = F.try_to_timestamp(F.regexp_extract(c, FILE_NAME_PATTERN, 1), F.lit("yyyy-MM-dd"))
    hour = F.regexp_extract(c, FILE_NAME_PATTERN, 2)
    return F.when(hour != "", F.timestamp_add("HOUR", hour.cast("int"), day))


def hours_crossed(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from start to end (10:59 -> 11:01 is 1)."""
    return F.timestamp_diff("HOUR", hour_of(start), hour_of(end))


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def week_start(ts: Column | str) -> Column:
    """Monday 00:00 of the week holding the timestamp."""
    return F.date_trunc("week", _col(ts))
