"""Timestamp expressions that are independent of the system clock and the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_SECONDS_PER_DAY = 86400


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for other formats or invalid times."""
    text_with_offset = F.when(text.rlike(rf"{_LOCAL_TIME}{_ZONE}\z"), text).when(
        text.rlike(rf"{_LOCAL_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    return text_with_offset.try_cast("timestamp")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6 / _SECONDS_PER_DAY


def to_local_timestamp(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``time_zone``, as a ``TIMESTAMP_NTZ``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return (
        utc_timestamp
        if time_zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp)
    )
