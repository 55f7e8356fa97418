"""Parsing of provider return periods such as ``MSitAE-APRIL-2025``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first; a period's month text must be one of
# these, ignoring case.
MONTH_NAMES = [
    "JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE",
    "JULY", "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER",
]

_PREFIX = "msitae-"
_MONTH_START = 8  # 1-based position of the month text, just after the prefix


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hyphen(p: Column) -> Column:
    return F.locate("-", p, _MONTH_START)


def period_shape_ok(period) -> Column:
    """The period starts ``MSitAE-`` (any case) and has a non-empty month text ending at a
    hyphen: ``MSitAE--2025``, ``MSitAE-MAY`` and ``APRIL-2025`` fail."""
    p = _col(period)
    return F.coalesce(F.lower(p).startswith(_PREFIX) & (_hyphen(p) > _MONTH_START), F.lit(False))


def month_text(period) -> Column:
    p = _col(period)
    return F.substring(p, F.lit(_MONTH_START), _hyphen(p) - _MONTH_START)


def year_text(period) -> Column:
    p = _col(period)
    return F.substring(p, _hyphen(p) + 1, F.lit(4))


def parse_period(period) -> Column:
    """First day of the period's month, or null when the shape, month name or year is bad.

    ``MSitAE-APRIL-2025`` and ``MSitAE-april-2025-v2`` give 2025-04-01; ``MSitAE-APR-2025``
    and ``MSitAE-FOO-2025`` give null.
    """
    p = _col(period)
    month = F.upper(month_text(p))
    month_no = None
    for i, name in enumerate(MONTH_NAMES, start=1):
        month_no = F.when(month == name, F.lit(i)) if month_no is None else month_no.when(month == name, F.lit(i))
    year = year_text(p)
    good = period_shape_ok(p) & year.rlike("^[0-9]{4}$") & month_no.isNotNull()
    return F.when(good, F.make_date(year.cast("int"), month_no, F.lit(1)))
