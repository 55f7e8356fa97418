"""Census readings streamed into a current per-ward snapshot.

The state is the snapshot itself (one row per ward, bounded by the number of
wards): each micro-batch reduces its readings to one per ward, merges them with
the stored snapshot under the same order (latest time, then the reading tie
order) and replaces it. The merge is idempotent, so a replayed batch changes
nothing, and a reading older than the stored one never replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeflow import schemas
from aeflow.operators import snapshot
from aeflow.operators.ordering import desc, keep_first
from aeflow.sources.warehouse import Warehouse
from aeflow.streaming.common import file_stream, run_available

LATEST_ORDER = [desc("updated_ts"), *snapshot.READING_ORDER]


def merge_latest(current: DataFrame, readings: DataFrame) -> DataFrame:
    """Per ward, the newer of the stored reading and the batch's best reading."""
    batch = snapshot.latest_per_ward(readings)
    both = current.unionByName(batch)
    return keep_first(both, ["ward_id"], LATEST_ORDER).select(*schemas.names(schemas.WARD_SNAPSHOT))


def stream_ward_snapshot(
    spark: SparkSession, census_folder: str, wh: Warehouse, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    stream = file_stream(spark, census_folder, schemas.RAW_CENSUS, files_per_trigger=files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = merge_latest(wh.read("silver.ward_snapshot"), batch)
        wh.write(merged, "silver.ward_snapshot", load_name="ward_snapshot")

    run_available(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    return wh.read("silver.ward_snapshot")
