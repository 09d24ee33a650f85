"""Timestamp parsing, bucketing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr(f"INTERVAL '{count:d}' SECOND")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as UTC. Return null for other formats and invalid dates."""
    since_epoch = text.try_cast("timestamp_ntz") - F.expr(_EPOCH)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.timestamp_seconds(since_epoch.cast("bigint"))
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` in UTC as ``yyyy-MM-dd HH:mm:ss``."""
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), F.expr(_EPOCH)).cast(
        "string"
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 instant with any UTC offset. Return null if ``text`` is not a valid instant."""
    return F.when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def interval_start(timestamp: Column, interval_seconds: int) -> Column:
    """Floor ``timestamp`` to the start of its half-open, epoch-aligned interval of length ``interval_seconds``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(interval_seconds * MICROS_PER_SECOND))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
