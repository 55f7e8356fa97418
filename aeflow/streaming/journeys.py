"""Visits streamed into the clean journey table and the journey fact.

Each micro-batch lands its rows as a delivery named after it, rebuilds the snapshot
from the census as it stands, inserts the batch's new journeys, updates the ward
dimension and appends the missing facts of the batch's arrival dates. A batch replayed
after a stop replaces its own delivery and finds the keys that it already inserted, so
it heals without duplicates wherever it stopped. There is no
watermark: a visit a month late is still loaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.plans import journey_load
from aeflow.sources.landing import land_visits
from aeflow.sources.warehouse import Warehouse
from aeflow.streaming.common import file_stream, run_available


def journey_batch_handler(wh: Warehouse, census: Callable[[], DataFrame], fail_after_clean: Callable[[int], bool] | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch id carries the same files.
        land_visits(wh, batch, delivery=f"stream-{batch_id:012d}")
        journey_load.load_ward_snapshot(wh, census())
        dates = journey_load.arrival_dates(batch)
        journey_load.load_clean_journeys(wh, batch, dates)
        if fail_after_clean is not None and fail_after_clean(batch_id):
            raise RuntimeError(f"stopped after the clean write of batch {batch_id}")
        journey_load.load_dim_ward(wh)
        journey_load.load_fact_journey(wh, dates)

    return handle


def stream_journeys(
    spark: SparkSession,
    visits_folder: str,
    census: Callable[[], DataFrame],
    wh: Warehouse,
    checkpoint: str,
    files_per_trigger: int = 1,
    fail_after_clean: Callable[[int], bool] | None = None,
) -> DataFrame:
    """Run the visit stream over every file available now; return the journey fact."""
    stream = file_stream(spark, visits_folder, schemas.RAW_VISITS, files_per_trigger=files_per_trigger)
    writer = stream.writeStream.foreachBatch(journey_batch_handler(wh, census, fail_after_clean)).option(
        "checkpointLocation", checkpoint
    )
    run_available(writer)
    return wh.table("gold.fact_journey")
