"""Text normalisation used to compare codes, reasons and ward ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c) -> Column:
    """Upper-case with trailing spaces removed: how ward ids, organisation codes and
    discharge reasons are compared (``w12 `` matches ``W12``). Leading spaces count."""
    return F.upper(F.rtrim(_col(c)))


def is_reason(c, reason: str) -> Column:
    """True when a discharge reason equals ``reason`` ignoring case and trailing spaces."""
    return norm_code(c) == F.lit(reason.upper())


def ward_from_location(location) -> Column:
    """Rewrite every ``Ward-`` (any case) in a location as ``W``: ``Ward-4`` -> ``W4``."""
    return F.regexp_replace(_col(location), "(?i)Ward-", "W")


_SIGNED_DIGITS = r"^[+-]?[0-9]+$"


_GROUPED_DIGITS = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+$"


def whole_number(c, separators: bool = False) -> Column:
    """The text without surrounding spaces as an int when it is an optional sign and digits
    within int range, else null. With ``separators``, ``1,234`` is read too."""
    t = F.trim(_col(c))
    if separators:
        t = F.when(t.rlike(_GROUPED_DIGITS), F.replace(t, F.lit(","), F.lit(""))).otherwise(t)
    return F.when(t.rlike(_SIGNED_DIGITS), t.try_cast("int"))


def lenient_int(c) -> Column:
    """Read a count leniently: :func:`whole_number`, or 0 (``''``, null, ``-``, ``n/a``,
    ``1,234``, ``2147483648`` and ``1.5`` all give 0)."""
    return F.coalesce(whole_number(c), F.lit(0))
