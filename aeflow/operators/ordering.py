"""Pick one row per key by an explicit order, as an aggregation rather than a window.

A window with ``row_number`` sends every row of a key to one task; a hot key (a
frequent attender, a retried batch) then stalls a stage. ``min`` over a struct is
combined map-side, so each task forwards at most one row per key to the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeflow.functions.timefn import micros_since_epoch


@dataclass(frozen=True)
class By:
    """One sort term: a column, its direction, nulls always last."""

    col: str
    descending: bool = False


def asc(c: str) -> By:
    return By(c, False)


def desc(c: str) -> By:
    return By(c, True)


def _sortable(df: DataFrame, term: By) -> Column:
    c = F.col(term.col)
    if not term.descending:
        return c
    dtype = df.schema[term.col].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return -micros_since_epoch(c)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return -c.cast("long")
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType, T.DateType)):
        if isinstance(dtype, T.DateType):
            return -F.unix_date(c)
        return -c
    raise TypeError(f"descending order on {dtype} is not supported")


def order_struct(df: DataFrame, order: list[By]) -> Column:
    """A struct whose natural ascending order is ``order`` with nulls last."""
    fields = []
    for i, term in enumerate(order):
        fields.append(F.col(term.col).isNull().alias(f"n{i}"))
        fields.append(_sortable(df, term).alias(f"v{i}"))
    return F.struct(*fields)


def keep_first(df: DataFrame, keys: list[str], order: list[By], keep: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (nulls last in every term).

    Rows that tie on every term and differ elsewhere are resolved by the remaining
    columns in ascending order, so the result never depends on partitioning. Each value
    travels once: those that the order holds as they are come back from there.
    """
    keep = keep or [c for c in df.columns if c not in keys]
    places = {term.col: f"_best.o.v{i}" for i, term in enumerate(order) if not term.descending}
    rest = [c for c in keep if c not in places]
    payload = [F.struct(*rest).alias("p")] if rest else []
    best = F.min(F.struct(order_struct(df, order).alias("o"), *payload))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(places.get(c, f"_best.p.{c}")).alias(c) for c in keep])
