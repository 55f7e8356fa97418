"""Time arithmetic on ``timestamp_ntz`` columns.

All arithmetic goes through microseconds since 1970-01-01. Spark evaluates the
difference of two zoneless times through the session time zone, so the readers
pin the session to UTC, where no daylight-saving gap can move a time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECOND = 1_000_000
_MINUTE = 60 * _SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_since_epoch(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``ts``; null stays null (session zone UTC)."""
    return F.unix_micros(_col(ts).cast("timestamp"))


def round_to_second(ts) -> Column:
    """Round to the nearest whole second, halves up (23:59:59.5 -> next day 00:00:00).

    The sub-second fraction is the same in every zone (zone offsets are whole
    seconds) and adding microseconds to a ``timestamp_ntz`` is zone-free, so the
    result never depends on the session zone; whole seconds pass through untouched.
    """
    ts = _col(ts)
    frac = F.pmod(micros_since_epoch(ts), F.lit(_SECOND))
    delta = F.when(frac >= _SECOND // 2, F.lit(_SECOND) - frac).otherwise(-frac)
    return F.when(frac == 0, ts).otherwise(F.timestamp_add("MICROSECOND", delta, ts))


def _minute_index(ts) -> Column:
    ts = _col(ts)
    return F.unix_date(F.to_date(ts)).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)


def minute_boundaries(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both truncated to the minute).

    10:00:59 -> 14:01:00 gives 241, not the 240 elapsed minutes. Negative when
    ``end`` precedes ``start``; null when either end is null.
    """
    return (_minute_index(end) - _minute_index(start)).cast("int")


def date_key(ts) -> Column:
    """``yyyyMMdd`` as an integer; null stays null."""
    ts = _col(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def time_key(ts) -> Column:
    """``HHmm`` as an integer, so 00:05 gives 5; null stays null."""
    ts = _col(ts)
    return (F.hour(ts) * 100 + F.minute(ts)).cast("int")


def month_start(ts) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


# Time-of-day bands of the time dimension: band name and first hour, in day order.
DAY_BANDS = [("Night", 0), ("Morning", 6), ("Afternoon", 12), ("Evening", 18)]


def day_band(hour) -> Column:
    """Night 0-5, Morning 6-11, Afternoon 12-17, Evening 18-23."""
    h = _col(hour)
    expr = None
    for name, first in reversed(DAY_BANDS):
        expr = F.when(h >= first, F.lit(name)) if expr is None else expr.when(h >= first, F.lit(name))
    return expr


def hour_floor(time: Column) -> Column:
    """The start of the clock hour that a zoneless time lies in."""
    return F.timestamp_add("MICROSECOND", -F.pmod(micros_since_epoch(time), F.lit(3_600_000_000)), time)


def hour_ceil(time: Column) -> Column:
    """The first start of a clock hour at or after a zoneless time."""
    start = hour_floor(time)
    return F.when(start == time, start).otherwise(F.timestamp_add("HOUR", F.lit(1), start))
