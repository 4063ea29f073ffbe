"""Epoch-millisecond arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# Korea Standard Time, the exchange's trading-day zone (UTC+9, no daylight saving).
KST_OFFSET_MS = 9 * HOUR_MS
KST = dt.timezone(dt.timedelta(hours=9))

_UNITS_MS = {
    "millisecond": 1, "second": 1000, "minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS,
}


def width_ms(width: str | int) -> int:
    """'1 minute', '5 minutes', '1 hour' or a number of ms -> milliseconds."""
    if isinstance(width, int):
        return width
    n, unit = width.strip().split()
    unit = unit.lower().rstrip("s")
    return int(n) * _UNITS_MS[unit]


def floor_to(ms: Column, step_ms: int) -> Column:
    """Epoch-aligned bucket start (floor, also for negative times)."""
    return ms - F.pmod(ms, F.lit(step_ms))


def ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def ts_to_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def local_date(ms: Column, offset_ms: int = KST_OFFSET_MS) -> Column:
    """Calendar date of an epoch-ms instant in a fixed-offset zone (KST by default)."""
    return F.date_from_unix_date(F.floor((ms + F.lit(offset_ms)) / F.lit(DAY_MS)).cast("int"))


def local_hour(ms: Column, offset_ms: int = KST_OFFSET_MS) -> Column:
    return (F.pmod(ms + F.lit(offset_ms), F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def day_bounds_ms(day: dt.date, tz: dt.tzinfo = KST) -> tuple[int, int]:
    """[start, end) of a local calendar day in epoch ms."""
    start = dt.datetime.combine(day, dt.time.min, tzinfo=tz)
    end = start + dt.timedelta(days=1)
    return int(start.timestamp() * 1000), int(end.timestamp() * 1000)


def yesterday(tz: dt.tzinfo = KST) -> dt.date:
    return dt.datetime.now(tz).date() - dt.timedelta(days=1)


def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def local_midnight_ms(day: dt.date | str, tz: dt.tzinfo = KST) -> int:
    return day_bounds_ms(as_date(day), tz)[0]
