"""Live hourly arrivals and breaches from the visit stream, late rows included.

Per-key state is a table of journey keys already counted (with their arrival
hour and breach flag of the earliest delivery), kept beside the stream's
checkpoint and partitioned by arrival date. Each micro-batch picks its first
delivery per new key, appends the keys not yet counted, and recomputes only the
hours it touched from that table, so hours already emitted are updated when a
late row arrives, and a replayed batch counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeflow import schemas
from aeflow.operators import journeys, merge
from aeflow.plans.journey_load import arrival_dates
from aeflow.plans.refresh import hour_floor
from aeflow.sources.versions import VersionedFolder
from aeflow.streaming.common import file_stream, run_available

SEEN = T.StructType(
    [
        T.StructField("journey_key", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("breached_4h", T.IntegerType()),
        T.StructField("arrival_date", T.DateType()),
    ]
)
HOURLY = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("arrivals", T.LongType()),
        T.StructField("breaches", T.LongType()),
    ]
)


def stream_hourly_arrivals(
    spark: SparkSession, visits_folder: str, state_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    seen, hourly = VersionedFolder(spark, f"{state_dir}/seen_keys"), VersionedFolder(spark, f"{state_dir}/hourly")
    if seen.current() is None:
        version = seen.next()
        spark.createDataFrame([], SEEN).write.partitionBy("arrival_date").parquet(version)
        seen.publish(version)
    stream = file_stream(spark, visits_folder, schemas.RAW_VISITS, files_per_trigger=files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = journeys.with_stage_waits(journeys.first_versions(journeys.keyed_visits(batch)))
        keys = first.select("journey_key", hour_floor("arrival_ts").alias("hour_start"), "breached_4h", F.to_date("arrival_ts").alias("arrival_date"))
        dates = arrival_dates(batch)
        # A stop during this append leaves some of the keys, which a replay then skips.
        new = merge.insert_only(keys, seen.read(SEEN).where(F.col("arrival_date").isin(dates)), ["journey_key"])
        # Clustered by date, or each task would add a small file to every date.
        new.hint("rebalance", "arrival_date").write.mode("append").partitionBy("arrival_date").parquet(seen.current())
        # Recount every date the batch touches (not only dates of newly added keys),
        # so a batch replayed after the key append still refreshes its hours.
        counts = seen.read(SEEN).where(F.col("arrival_date").isin(dates)).groupBy("hour_start").agg(
            F.count(F.lit(1)).cast("long").alias("arrivals"), F.sum("breached_4h").cast("long").alias("breaches")
        )
        hourly.replace(hourly.read(HOURLY).where(~F.to_date("hour_start").isin(dates)).unionByName(counts))

    run_available(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    return hourly.read(HOURLY)
