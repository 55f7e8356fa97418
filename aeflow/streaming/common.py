"""Stream start-up shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_available(stream_writer) -> None:
    """Process everything available now (in as many micro-batches as the source
    options allow), then stop."""
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def file_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet", files_per_trigger: int = 1, **options) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(folder)
