"""Time arithmetic on TIMESTAMP columns.

All of it works on epoch microseconds, so results do not depend on the session time
zone: windows are aligned to 1970-01-01 00:00 UTC and days are UTC days.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def duration_micros(duration: str | int) -> int:
    """``"5 seconds"``, ``"10 minutes"``, ``"1 hour"``... as microseconds; ints pass through."""
    if isinstance(duration, int):
        return duration
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", duration.lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"cannot read duration {duration!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumble_start(ts: str | Column, size: str | int) -> Column:
    """Start of the epoch-aligned, half-open tumbling window of length ``size`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    n = duration_micros(size)
    return F.timestamp_micros(us - F.pmod(us, F.lit(n)))


def shift(ts: str | Column, delta: str | int) -> Column:
    """``ts`` moved by ``delta`` (negative moves back)."""
    if isinstance(delta, str) and delta.strip().startswith("-"):
        n = -duration_micros(delta.strip()[1:])
    else:
        n = duration_micros(delta)  # ints may be negative
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(n))


def window_row_time(window_end: str | Column) -> Column:
    """Event time a window result carries into a later window: its end minus 1 ms."""
    return shift(window_end, "-1 millisecond")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of ``ts``, independent of the session time zone."""
    us = F.unix_micros(_col(ts))
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((us - F.pmod(us, day)) / day).cast("int"))


def epoch_millis(ts: str | Column) -> Column:
    """Whole milliseconds since the epoch, rounded down."""
    return F.unix_millis(_col(ts))


def from_epoch_millis(ms: str | Column) -> Column:
    return F.timestamp_millis(_col(ms))
