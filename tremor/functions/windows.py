"""Event-time window arithmetic on microsecond timestamps.

Windows are half-open, ``[start, start + size)``, with starts at multiples of the
slide counted from the Unix epoch. All arithmetic is on exact integers, so the
session time zone never matters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1, "microseconds": 1, "us": 1,
    "millisecond": 1_000, "milliseconds": 1_000, "ms": 1_000,
    "second": 1_000_000, "seconds": 1_000_000, "s": 1_000_000,
    "minute": 60_000_000, "minutes": 60_000_000, "min": 60_000_000,
    "hour": 3_600_000_000, "hours": 3_600_000_000, "h": 3_600_000_000,
    "day": 86_400_000_000, "days": 86_400_000_000, "d": 86_400_000_000,
}


def duration_us(duration: str | int) -> int:
    """Microseconds in a duration such as ``"240 minutes"`` or ``"5 ms"``; ints pass through."""
    if isinstance(duration, int):
        return duration
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", duration)
    if not m or m.group(2).lower() not in _UNITS_US:
        raise ValueError(f"unsupported duration: {duration!r}")
    return int(m.group(1)) * _UNITS_US[m.group(2).lower()]


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def pane_index(ts: Column, slide_us: int) -> Column:
    """Number of the slide-sized pane holding ``ts``: floor(t / slide)."""
    t = micros(ts)
    return ((t - F.pmod(t, F.lit(slide_us))) / F.lit(slide_us)).cast("long")


def index_start(index: Column, slide_us: int) -> Column:
    return F.timestamp_micros(index * F.lit(slide_us))


def tumbling_start(ts: Column, size_us: int) -> Column:
    """Start of the tumbling window of ``size_us`` holding ``ts``."""
    return index_start(pane_index(ts, size_us), size_us)


def window_end(start: Column, size_us: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(size_us))


def sliding_indexes(ts: Column, size_us: int, slide_us: int) -> Column:
    """ARRAY of window numbers k (start = k * slide) whose window holds ``ts``.

    A time t lies in [k*slide, k*slide + size) for k from floor((t - size) / slide) + 1
    to floor(t / slide).
    """
    t = micros(ts)
    last = ((t - F.pmod(t, F.lit(slide_us))) / F.lit(slide_us)).cast("long")
    shifted = t - F.lit(size_us)
    first = ((shifted - F.pmod(shifted, F.lit(slide_us))) / F.lit(slide_us)).cast("long") + F.lit(1)
    return F.sequence(first, last)
