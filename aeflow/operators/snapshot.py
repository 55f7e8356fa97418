"""Ward census: current snapshot, per-ward latest readings and occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.functions import norm_code, occupancy_pct
from aeflow.operators.ordering import asc, desc, keep_first

# When several readings of one ward share a time: most beds, then most occupied
# beds, then smallest name and specialty, nulls last each time.
READING_ORDER = [desc("total_beds"), desc("occupied_beds"), asc("ward_name"), asc("specialty")]


def normalise_census(census: DataFrame) -> DataFrame:
    """Ward ids upper-cased with trailing spaces removed."""
    return census.withColumn("ward_id", norm_code("ward_id"))


def with_occupancy(df: DataFrame) -> DataFrame:
    return df.withColumn("occupancy_pct", occupancy_pct("occupied_beds", "total_beds"))


def one_reading_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse readings sharing ``keys`` to one, by :data:`READING_ORDER`."""
    return keep_first(df, keys, READING_ORDER)


def latest_timestamp(census: DataFrame):
    """Table-wide latest reading time (nulls ignored), as a scalar subquery column."""
    return census.select(F.max("updated_ts")).scalar()


def current_snapshot(census: DataFrame) -> DataFrame:
    """Readings stamped with the table-wide latest time, one per ward, with occupancy.

    A ward stamped even one second earlier than the latest time is left out; that
    is the snapshot the clean layer has always published.
    """
    latest = census.where(F.col("updated_ts") == latest_timestamp(census))
    snap = one_reading_per(normalise_census(latest).where(F.col("ward_id").isNotNull()), ["ward_id"])
    return with_occupancy(snap).select(*schemas.names(schemas.WARD_SNAPSHOT))


def latest_per_ward(census: DataFrame) -> DataFrame:
    """Each ward's own latest reading, so wards stamped a second apart are kept."""
    c = normalise_census(census).where(F.col("updated_ts").isNotNull())
    order = [desc("updated_ts"), *READING_ORDER]
    snap = keep_first(c, ["ward_id"], order)
    return with_occupancy(snap).select(*schemas.names(schemas.WARD_SNAPSHOT))


def out_of_range_readings(census: DataFrame) -> DataFrame:
    """Every reading (repeats kept) whose occupancy is below 0 or above 100 percent."""
    c = with_occupancy(normalise_census(census))
    bad = (F.col("occupancy_pct") < 0) | (F.col("occupancy_pct") > 100)
    return c.where(bad).select("ward_id", "updated_ts", "total_beds", "occupied_beds", "occupancy_pct")
