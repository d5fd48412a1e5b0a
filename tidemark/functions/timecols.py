"""Event-time helpers over epoch numbers.

The tables carry epoch seconds or milliseconds.  Bucketing is done with
integer arithmetic on those numbers, so results never depend on the session
time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_to(col: Column | str, step: int) -> Column:
    """Largest multiple of ``step`` not above the value (epoch-aligned)."""
    c = _c(col)
    return c - F.pmod(c, F.lit(step))


def epoch_ts(col: Column | str) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(_c(col))


def epoch_ms_ts(col: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_c(col))


def window_end_ts(col: Column | str, size: int, unit: str = "s") -> Column:
    """End of the tumbling window ``[start, start + size)`` holding the time."""
    end = floor_to(col, size) + F.lit(size)
    return epoch_ms_ts(end) if unit == "ms" else epoch_ts(end)


def day_of(col: Column | str, unit: str = "s") -> Column:
    """UTC calendar date of an epoch time."""
    per_day = DAY_S * (1000 if unit == "ms" else 1)
    days = (floor_to(col, per_day) / F.lit(per_day)).cast("int")
    return F.date_from_unix_date(days)
