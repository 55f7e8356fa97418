"""Provider return files picked up as they land, each processed exactly once.

The lines of a file are numbered and parsed like in the batch load. The checkpoint
records which files were read, so a restart never reads a file again, and each
micro-batch owns a partition of the results, which a replay replaces. Rows with an
unparseable period go to the quarantine table, the rest to the clean monthly table
with their source file and line.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.operators import providers
from aeflow.sources.returns_csv import numbered_lines, parse_return_lines, placed_lines
from aeflow.streaming.common import file_stream, run_available


def stream_provider_files(
    spark: SparkSession, folder: str, out_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Run the file stream over every file available now; return the clean rows."""
    files = placed_lines(file_stream(spark, folder, "value string", "text", files_per_trigger, lineSep="\n"))
    clean_path, rejects_path = f"{out_dir}/clean_provider_months", f"{out_dir}/rejected_return_rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Read, numbered and parsed once for both tables, with no more tasks than cores, as
        # batches are small. A lost block is computed again.
        landing = parse_return_lines(numbered_lines(batch)).coalesce(spark.sparkContext.defaultParallelism)
        landing = landing.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clean = providers.clean_provider_months(landing, keep_source=True)
            for rows, path in ((clean, clean_path), (providers.rejected_return_rows(landing), rejects_path)):
                own = rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch_id")
                own.option("partitionOverwriteMode", "dynamic").parquet(path)
        finally:
            landing.unpersist()

    run_available(files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    return spark.read.parquet(clean_path).drop("batch_id")
