"""Conversions between epoch seconds and UTC dates and timestamps.

Jobs work in epoch seconds and convert only as a final step. Timestamps are ``TIMESTAMP_NTZ`` values
in UTC. No conversion depends on the session time zone, so results are unaffected by its
daylight-saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_BOUND_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def micros_sql(seconds: str) -> str:
    """Return SQL that converts seconds to microseconds, rounded to the nearest integer."""
    return f"(floor({seconds}) * 1000000 + bigint(rint((({seconds}) - floor({seconds})) * 1e6D)))"


def to_timestamp(seconds: str) -> Column:
    """Convert an epoch-seconds column or SQL expression to a microsecond-precision UTC timestamp."""
    return F.expr(f"timestampadd(MICROSECOND, {micros_sql(seconds)}, {_EPOCH})")


def timestamp_literal(seconds: float | None) -> Column:
    """Create a UTC timestamp literal from epoch seconds."""
    return to_timestamp("double(NULL)" if seconds is None else f"{float(seconds)!r}D")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds elapsed between two UTC timestamps."""
    return (end - start).cast("decimal(20,6)").cast("double")


def to_epoch(timestamp: Column) -> Column:
    """Convert a UTC timestamp to fractional epoch seconds."""
    return seconds_between(F.expr(_EPOCH), timestamp)


def floor_to(seconds: Column, step: int) -> Column:
    """Round epoch seconds down to a multiple of ``step`` seconds."""
    return F.floor(seconds / step) * step


def to_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))


def hour_of_day(seconds: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return F.pmod(F.floor(seconds / HOUR), F.lit(24)).cast("int")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(timestamp), midnight)


def parse_bound(text: Column) -> Column:
    """Strictly parse a ``YYYY-MM-DD HH:MM:SS`` string as a timestamp; null if it is invalid."""
    return F.when(text.rlike(_BOUND_PATTERN), text.try_cast("timestamp_ntz"))
