"""Parse and truncate timestamps in UTC, independent of the session time zone."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

# Supported timestamp formats: user input (2024-05-05 00:00:00) and incoming JSON Lines
# (2024-03-09T07:52:48.292Z). Year zero is invalid.
_PLAIN_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
)
_ISO_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"
)


def to_instant(timestamp: str | datetime) -> datetime:
    """Read text like ``2024-05-05 00:00:00``, or a datetime without a zone, as UTC."""
    if isinstance(timestamp, str):
        if not re.fullmatch(_PLAIN_TIMESTAMP_PATTERN, timestamp):
            raise ValueError(f"{timestamp!r} is not written like 2024-05-05 00:00:00")
        timestamp = datetime.fromisoformat(timestamp)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_plain_timestamp(text: Column) -> Column:
    """The instant written exactly like ``2024-05-05 00:00:00`` in UTC, or null."""
    return when(
        text.rlike(rf"\A{_PLAIN_TIMESTAMP_PATTERN}\z"),
        concat(text, lit("Z")).try_cast("timestamp_ltz"),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted exactly like ``2024-03-09T07:52:48.292Z``, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_ISO_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ltz")
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC wall-clock time as ``TIMESTAMP_NTZ``."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
