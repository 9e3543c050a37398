"""Strict string conversions. Spark's built-in casts also accept `NaN`, `12f`, `1e3` and partial dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_NUMBER = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
PLAIN_TIMESTAMP = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} *\z"
)


def is_number(text: Column) -> Column:
    """Check whether the text is a plain decimal number, ignoring leading and trailing spaces."""
    return text.rlike(PLAIN_NUMBER)


def to_number(text: Column) -> Column:
    """Cast a plain decimal number to double, returning null for any other text."""
    return F.when(is_number(text), text.try_cast("double"))


def to_timestamp(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp, returning null for any other text."""
    return F.when(text.rlike(PLAIN_TIMESTAMP), text.try_cast("timestamp_ntz"))


def extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Unlike `regexp_extract`, return null if there is no match."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def substring_after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first occurrence of `delimiter`, which must be present."""
    return F.substr(text, F.instr(text, delimiter) + len(delimiter))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
