"""Time arithmetic on `timestamp_ntz` values interpreted as UTC, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
EPOCH = datetime(1970, 1, 1)
# Options for Spark's JSON functions, which otherwise truncate timestamps to milliseconds.
EXACT_JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def as_utc(timestamp: str | datetime) -> datetime:
    """Convert an ISO 8601 string or a datetime to a naive UTC datetime. Naive input is assumed to be UTC."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def timestamp_literal(timestamp: str | datetime) -> Column:
    """Return a `timestamp_ntz` literal in UTC."""
    return F.lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in microseconds. Clock skew can make the result negative."""
    # `timestamp_diff` would interpret both in the session time zone and be off by an hour in a DST gap.
    start, end = (
        F.col(column) if isinstance(column, str) else column for column in (start, end)
    )
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in microseconds with negative values clamped to 0, or null if either input is null."""
    difference = micros_between(start, end)
    return F.when(difference < 0, 0).otherwise(difference)


def epoch_micros(timestamp: Column | str) -> Column:
    return micros_between(timestamp_literal(EPOCH), timestamp)


def to_timestamp_ntz(timestamp: Column | str, origin: str | datetime = EPOCH) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` by adding its offset from the Unix epoch to `origin`."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_literal(origin)
    )


def floor_millis(micros: Column) -> Column:
    """Convert microseconds to whole milliseconds, rounding toward negative infinity."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(1000)), F.lit(1000))
