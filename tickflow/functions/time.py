"""Epoch-millisecond time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
LAST_MS = 253_402_300_799_999  # end of the year 9999, the last instant that can be written as text


def instant_ms(ms: Column) -> Column:
    """``ms`` when it is a time from 1 to 9999, else null (such as microseconds taken for milliseconds)."""
    return F.when(ms.between(-62_135_596_800_000, LAST_MS), ms)


def floor_ms(ms: Column, unit_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``unit_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(unit_ms))


def hour_start(ms: Column) -> Column:
    """UTC hour start of an epoch-ms value, as a TIMESTAMP."""
    return F.timestamp_millis(floor_ms(instant_ms(ms), HOUR_MS))


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-ms value; null out of range."""
    return F.date_from_unix_date(F.floor(instant_ms(ms) / F.lit(DAY_MS)).cast("int"))


def utc_text(ms: Column, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Format epoch milliseconds in UTC whatever the session time zone is."""
    ntz = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(ntz, pattern)
