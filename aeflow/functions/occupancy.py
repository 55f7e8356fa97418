"""Ward occupancy percentage with exact half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(num: Column, den: Column) -> Column:
    # Decimal division keeps 18 fractional digits here, far more than the 1/den
    # distance between a non-integral quotient and an integer, so the floor is exact.
    return F.floor(num.cast("decimal(20,0)") / den.cast("decimal(20,0)")).cast("long")


def occupancy_pct(occupied, total) -> Column:
    """occupied / total * 100 as decimal(5,2), rounded half away from zero.

    2 of 3 gives 66.67 and 1 of 32 gives 3.13. 0.00 when total is null, zero or
    negative; null when only occupied is null. Values above 100 are kept; a value of
    1000 or more does not fit decimal(5,2) and fails the cast.
    """
    o = _col(occupied).cast("long")
    t = _col(total).cast("long")
    mag = F.abs(o)
    hundredths = _floor_div(mag * 20000 + t, t * 2)
    signed = F.when(o < 0, -hundredths).otherwise(hundredths)
    pct = (signed.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")
    return F.when(t.isNull() | (t <= 0), F.lit(0).cast("decimal(5,2)")).otherwise(pct)
