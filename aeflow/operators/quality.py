"""Data-quality assertions and table constraints, each counted in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.sources.warehouse import key_report

STAGE_MINS = ["mins_arrival_to_triage", "mins_triage_to_doctor", "mins_doctor_to_dta", "mins_dta_to_ward"]


def negative_stage(df: DataFrame):
    """True when any of the four stage waits is below zero (nulls do not count)."""
    return F.coalesce(F.least(*[F.col(c) for c in STAGE_MINS]) < 0, F.lit(False))


def quality_report(
    spark: SparkSession, journeys: DataFrame, snapshot: DataFrame, fact: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """The six silver and gold assertions; every check runs even when one fails."""
    j = journeys.agg(
        F.count_if(negative_stage(journeys)).alias("neg"), F.count_if(F.col("journey_key").isNull()).alias("nullkey")
    ).first()
    s = snapshot.agg(F.count_if((F.col("occupancy_pct") < 0) | (F.col("occupancy_pct") > 100)).alias("bad")).first()
    null_fk = F.col("arrival_date_key").isNull() | F.col("arrival_time_key").isNull() | F.col("ward_key").isNull()
    f = fact.agg(F.count_if(null_fk).alias("nullfk")).first()
    dates = dim_date.select(F.col("date_key").alias("arrival_date_key")).distinct()
    orphans = fact.select("arrival_date_key").join(dates, "arrival_date_key", "left_anti").count()
    dup_dates = dim_date.groupBy("date_key").count().where(F.col("count") > 1).count()
    rows = [
        ("silver", "negative_waits", j["neg"]),
        ("silver", "occupancy_bounds", s["bad"]),
        ("silver", "null_journey_key", j["nullkey"]),
        ("gold", "null_foreign_keys", f["nullfk"]),
        ("gold", "orphan_arrival_dates", orphans),
        ("gold", "duplicate_date_keys", dup_dates),
    ]
    out = spark.createDataFrame([(a, b, int(n)) for a, b, n in rows], "layer string, check_name string, violations bigint")
    return out.withColumn("passed", F.col("violations") == 0)


def primary_key_checks(spark: SparkSession, tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows, null keys and duplicated key values of each keyed table."""
    rows = []
    for name, (df, key) in tables.items():
        r = key_report(df, [key])
        rows.append((name, key, r["rows"], r["null_keys"], r["duplicate_keys"]))
    out = spark.createDataFrame(rows, "table_name string, key_column string, row_count bigint, null_keys bigint, duplicate_keys bigint")
    return out.withColumn("passed", (F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0))


def not_null_checks(spark: SparkSession, tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Null count of every required column, one aggregate per table."""
    rows = []
    for name, (df, cols) in tables.items():
        r = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
        rows += [(name, c, int(r[c])) for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string, null_count bigint")


def foreign_key_checks(spark: SparkSession, references: dict[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Fact rows whose reference is null or missing from its dimension."""
    rows = []
    for name, (fact, col, dim, dim_col) in references.items():
        side = dim.select(F.col(dim_col).alias(col)).distinct()
        rows.append((name, fact.select(col).join(side, col, "left_anti").count()))
    return spark.createDataFrame(rows, "reference string, orphans bigint")
