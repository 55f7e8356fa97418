"""Readers of the three raw inputs with explicit schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeflow import schemas


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than there are cores (one large
    row group, say) over all cores before the heavy stages; large multi-file inputs
    already have enough splits and pass through unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    # Zoneless times are computed through UTC, where local and universal time agree,
    # so no daylight-saving rule can shift or drop an hour.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(schema).parquet(path)


def read_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw visit records, one row per appended visit record."""
    return spread(_read(spark, f"{source_dir}/ae_visits.parquet", schemas.RAW_VISITS))


def read_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ward bed readings from the bed-management feed."""
    return _read(spark, f"{source_dir}/ward_census.parquet", schemas.RAW_CENSUS)


def read_return_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines of the monthly provider return files: (file_name, line_no, line)."""
    return _read(spark, f"{source_dir}/return_lines.parquet", schemas.RETURN_LINES)
