"""Date and timestamp expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    explode,
    floor,
    from_utc_timestamp,
    lit,
    month,
    regexp_extract,
    sequence,
    timestamp_seconds,
    to_json,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# Timestamps overflow slightly beyond this many seconds from the epoch.
_MAX_EPOCH = 9 * 10**12
_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIME = _ISO_DATE + r"T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return timestamp_seconds(when(seconds.between(-_MAX_EPOCH, _MAX_EPOCH), seconds))


def time_slot_index(timestamp: Column, slot_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time slot that contains a timestamp."""
    return floor(unix_seconds(timestamp) / slot_seconds)


def local_date(timestamp: Column, zone: str = "UTC") -> Column:
    """Return the calendar date of a timestamp in the given time zone."""
    wall_time = timestamp if zone == "UTC" else from_utc_timestamp(timestamp, zone)
    return date_from_unix_date(time_slot_index(wall_time, SECONDS_PER_DAY).cast("int"))


def start_of_day(day: Column, zone: str = "UTC") -> Column:
    """Return the timestamp at which a calendar day starts in the given time zone."""
    wall_time = timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)
    return wall_time if zone == "UTC" else to_utc_timestamp(wall_time, zone)


def date_spine(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or no rows if ``end`` is before ``start``."""
    return explode(when(start <= end, sequence(start, end)))


def year_month_key(day: Column) -> Column:
    """Return a date's year and month as the integer ``yyyyMM``."""
    return year(day) * 100 + month(day)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is malformed or invalid."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits as UTC, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_ISO_TIME}\z"), concat(text, lit("Z")).try_cast("timestamp")
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` in UTC, with six fractional digits unless they are all zero."""
    as_json = to_json(
        array(timestamp),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
    return when(timestamp.isNotNull(), regexp_extract(as_json, r'"(.*?)(\.0{6})?"', 1))
