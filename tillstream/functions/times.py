"""Event-time expressions.

Event times are epoch milliseconds (``bigint``).  Days and window bounds are
computed on the integer so they do not depend on the session time zone; the
formatted bounds use the session zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
SECONDS_LIMIT = 10**10  # a numeric time below this is in seconds, else in milliseconds
LAST_MS = 253_402_300_799_999  # the end of year 9999; later times are no event times
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_ms(ts) -> Column:
    """Epoch milliseconds from a numeric time given in seconds or milliseconds; null beyond year 9999."""
    t = col_(ts)
    ms = F.when(t < SECONDS_LIMIT, t * 1000).otherwise(t)
    return F.when(F.abs(ms) <= LAST_MS, ms).cast("bigint")


def time_unit(ts) -> Column:
    t = col_(ts)
    return F.when(t.isNull(), F.lit(None).cast("string")).when(t < SECONDS_LIMIT, F.lit("s")).otherwise(F.lit("ms"))


def utc_date(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(col_(ms) / MS_PER_DAY).cast("int"))


def as_timestamp(ms) -> Column:
    return F.timestamp_millis(col_(ms).cast("bigint"))


def window_start_ms(ms, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ms``; windows are aligned to the epoch."""
    m = col_(ms)
    return m - F.pmod(m, F.lit(size_ms))


def as_text(ms) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of epoch milliseconds in the session zone (UTC)."""
    return F.date_format(as_timestamp(ms), TEXT_FORMAT)


def window_columns(start_ms_col: str, size_ms: int, with_end: bool = True) -> list[Column]:
    """``stt``, ``edt`` and ``cur_date`` of a window, from its start in ms."""
    start = F.col(start_ms_col)
    cols = [as_text(start).alias("stt")]
    if with_end:
        cols.append(as_text(start + size_ms).alias("edt"))
    cols.append(utc_date(start).alias("cur_date"))
    return cols


_UNITS = {"ms": 1, "millisecond": 1, "s": 1000, "sec": 1000, "second": 1000, "min": 60_000,
          "minute": 60_000, "h": 3_600_000, "hour": 3_600_000, "day": MS_PER_DAY}


def parse_duration_ms(text: str) -> int:
    """Milliseconds of a duration such as ``'10 seconds'``, ``'3 hours'`` or ``'500 ms'``."""
    amount, unit = text.split()
    unit = unit.lower()
    if unit not in _UNITS:
        unit = unit.rstrip("s")
    return int(float(amount) * _UNITS[unit])


def empty(c) -> Column:
    """True when text is null or ''."""
    x = col_(c)
    return x.isNull() | (x == "")
