"""Dimensions of the star schema: date, time, ward and organisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.functions import day_band, norm_code
from aeflow.operators.merge import scd1_merge


def dim_date_for_years(spark: SparkSession, years: DataFrame) -> DataFrame:
    """One row per day of every whole year between the smallest and largest ``year`` of ``years``.

    ``years`` is reduced to its two bounds first, so the expansion is bounded by the
    calendar span, not by the data.
    """
    bounds = years.agg(F.min("year").alias("y0"), F.max("year").alias("y1")).where(F.col("y0").isNotNull())
    days = bounds.select(
        F.explode(F.sequence(F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(31)))).alias("d")
    )
    d = F.col("d")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) + 1).cast("int").alias("day_of_week"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.month(d).cast("int").alias("month_of_year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
    )


def dim_date(spark: SparkSession, fact_journey: DataFrame, provider_months: DataFrame) -> DataFrame:
    """Date dimension covering whole years of every date the two facts carry."""
    keys = fact_journey.select(
        F.explode(F.array("arrival_date_key", "dta_date_key", "discharge_date_key")).alias("k")
    ).select((F.col("k") / 10000).cast("int").alias("year"))
    periods = provider_months.select(F.year("period").cast("int").alias("year"))
    return dim_date_for_years(spark, keys.unionByName(periods).where(F.col("year").isNotNull()))


def dim_time(spark: SparkSession) -> DataFrame:
    """1,440 rows, one per minute of the day, with its time-of-day band."""
    m = spark.range(24 * 60).select(F.col("id").cast("int").alias("m"))
    h = (F.col("m") / 60).cast("int")
    mi = F.col("m") % 60
    return m.select(
        (h * 100 + mi).cast("int").alias("time_key"),
        h.alias("hour"),
        mi.cast("int").alias("minute"),
        day_band(h).alias("day_band"),
    )


def unknown_ward(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(-1, "UNK", "Unknown", "Unknown", 0)], schemas.DIM_WARD)


def unknown_organisation(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(-1, "UNK", "Unknown")], schemas.DIM_ORGANISATION)


# Null-equivalents of the ward dimension's type 1 attributes: a change only
# between null and '' (or 0 beds) is not a change.
WARD_ATTRS = {"ward_name": "", "specialty": "", "total_beds": 0}
ORG_ATTRS = {"org_name": ""}


def update_dim_ward(current: DataFrame, snapshot: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Type 1 update of the ward dimension from a snapshot (one row per ward id)."""
    spark = snapshot.sparkSession
    incoming = snapshot.select("ward_id", "ward_name", "specialty", "total_beds")
    out = scd1_merge(current, incoming, "ward_id", "ward_key", WARD_ATTRS, unknown_ward(spark), scratch_dir)
    return out.select(*schemas.names(schemas.DIM_WARD))


def organisations_from_months(months: DataFrame) -> DataFrame:
    """One row per normalised code with the name on its latest period (greatest on ties)."""
    latest = F.max(F.struct("period", "org_name"))
    return (
        months.withColumn("org_code", norm_code("org_code"))
        .where(F.col("org_code").isNotNull())
        .groupBy("org_code")
        .agg(latest.alias("_l"))
        .select("org_code", F.col("_l.org_name").alias("org_name"))
    )


def update_dim_organisation(current: DataFrame, months: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Type 1 update of the organisation dimension from clean monthly rows."""
    spark = months.sparkSession
    incoming = organisations_from_months(months)
    out = scd1_merge(current, incoming, "org_code", "org_key", ORG_ATTRS, unknown_organisation(spark), scratch_dir)
    return out.select(*schemas.names(schemas.DIM_ORGANISATION))
