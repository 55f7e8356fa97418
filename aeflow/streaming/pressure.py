"""Bed-pressure alerts from the census stream, each alert emitted once.

State is kept in two tables beside the checkpoint: the readings seen so far,
one per (ward, time) and partitioned by reading date, and the alerts already
emitted, keyed by (ward, run start). Each micro-batch merges its readings into
the first, recomputes runs for the wards it touched (bucketed by day, so no
ward lands whole in one window) and appends alerts of runs that had none. The
alert time is the run's third reading, so an alert is known as soon as that
reading has arrived. A run may go on after its alert, so the runs returned are
those of all stored readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.operators import census_analytics, merge
from aeflow.streaming.common import file_stream, run_available


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def stream_bed_pressure(
    spark: SparkSession, census_folder: str, state_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Read all waiting census files; returns the runs so far. Alerts are in ``state_dir``/alerts."""
    readings_path, alerts_path = f"{state_dir}/readings", f"{state_dir}/alerts"
    stream = file_stream(spark, census_folder, schemas.RAW_CENSUS, files_per_trigger=files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("updated_ts").isNotNull()).withColumn("ward_id", F.upper(F.rtrim("ward_id")))
        wards = fresh.select("ward_id").distinct()
        if _exists(spark, readings_path):
            seen = spark.read.schema(schemas.RAW_CENSUS).parquet(readings_path)
            fresh = merge.insert_only(fresh.distinct(), seen, schemas.names(schemas.RAW_CENSUS))
        staged = f"{state_dir}/_batch/{batch_id}"
        fresh.distinct().withColumn("reading_date", F.to_date("updated_ts")).write.mode("overwrite").parquet(staged)
        spark.read.parquet(staged).write.mode("append").partitionBy("reading_date").parquet(readings_path)
        history = spark.read.parquet(readings_path).drop("reading_date").join(wards, "ward_id", "left_semi")
        runs = census_analytics.bed_pressure_runs(history)
        if _exists(spark, alerts_path):
            sent = spark.read.parquet(alerts_path).select(F.col("ward_id").alias("_ward"), F.col("alert_ts").alias("_sent"))
            same_run = (F.col("ward_id") == F.col("_ward")) & F.col("_sent").between(F.col("run_start"), F.col("run_end"))
            runs = runs.join(sent, same_run, "left_anti")
        runs.select("ward_id", "run_start", "alert_ts").write.mode("append").parquet(alerts_path)

    run_available(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    readings = spark.read.schema(schemas.RAW_CENSUS).parquet(readings_path)
    return census_analytics.bed_pressure_runs(readings)
