"""Event time expressions. The tracker encodes the time in each row's key, a time-based UUID (RFC 4122, version 1)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    date_format,
    floor,
    hour,
    lit,
    substring,
    timestamp_seconds,
    to_date,
    try_to_timestamp,
    unix_seconds,
    when,
)

# Timestamp format used in messages, always in UTC.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TIME_UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-1\p{XDigit}{3}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)

# UUID timestamps count 100 ns ticks since 1582-10-15.
_UUID_EPOCH_OFFSET_TICKS = 122_192_928_000_000_000
_TICKS_PER_SECOND = 1e7


def is_time_uuid(key: Column) -> Column:
    """Check whether `key` is exactly a version 1 UUID, ignoring case. Never returns null."""
    return coalesce(key.rlike(_TIME_UUID_PATTERN), lit(False))


def time_uuid_to_timestamp(key: Column) -> Column:
    """Extract a time UUID's timestamp, truncated to seconds. Invalid keys give a meaningless result but never raise.

    Ticks are divided as doubles, so the last tick of a second may round up to the next second. This matches the
    timestamps of messages that have already been published.
    """
    timestamp_hex = concat(
        substring(key, 16, 3), substring(key, 10, 4), substring(key, 1, 8)
    )
    ticks = conv(timestamp_hex, 16, 10).try_cast("long") - _UUID_EPOCH_OFFSET_TICKS
    return timestamp_seconds(floor(ticks.cast("double") / _TICKS_PER_SECOND))


def key_time(key: Column) -> Column:
    """Return the event time encoded in `key`, or null if the key is invalid."""
    return when(is_time_uuid(key), time_uuid_to_timestamp(key))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as a string in the message format."""
    return date_format(timestamp, TIME_FORMAT)


def parse_time(text: Column) -> Column:
    """Parse a message's timestamp string, returning null if it is invalid.

    ISO 8601 formats are also accepted, but only with a full date: Spark would give a time-only value today's date.
    """
    return when(text.rlike(r"\A\d{4}-\d\d-\d\d"), try_to_timestamp(text))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the `bucket_seconds` interval containing `timestamp`, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def date_and_hour(timestamp: Column | str = "ts") -> dict[str, Column]:
    """Derive the `dates` and `hours` report columns from a timestamp."""
    return {"dates": to_date(timestamp), "hours": hour(timestamp)}
