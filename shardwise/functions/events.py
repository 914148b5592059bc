"""Event-time extraction from raw text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date-time anywhere in a line: YYYY-MM-DD HH:MM:SS, any one character, then
# exactly six digits.
EMBEDDED_TIMESTAMP = r"(?s)([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}).[0-9]{6}"


def embedded_event_time(line: Column) -> Column:
    """The first embedded time stamp of a line as a UTC timestamp cut to seconds.

    Only the first match is tried; if it is not a real date-time (month 13,
    second 60) the result is null, even when a later match would be valid.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(line, EMBEDDED_TIMESTAMP, i).try_cast("int")

    return F.when(
        (part(6) < 60) & (part(1) >= 1),
        F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6).cast("decimal(8,6)"), F.lit("UTC")),
    )


def event_time_or_fallback(line: Column, fallback: Column | None = None) -> tuple[Column, Column]:
    """``(event_time, used_fallback)``: the embedded time, or ``fallback`` (default: now)."""
    found = embedded_event_time(line)
    fallback = F.current_timestamp() if fallback is None else fallback
    return F.coalesce(found, fallback), found.isNull()


def ntz_as_utc(col: Column) -> Column:
    """A zone-less timestamp read as UTC, as a ``timestamp``; independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, col))
