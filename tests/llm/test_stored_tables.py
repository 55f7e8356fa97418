"""What steps of a job leave on disk."""

import time

from pyspark.sql import functions as F

from aeflow.llm.common import stored


def _shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = disk.getAllFiles().mkString(" ").split()
    return {n for n in names if "/shuffle_" in n}


def test_shuffle_files_of_a_step_go_when_the_next_is_stored(spark):
    before = _shuffle_files(spark)
    counts = stored(spark.range(100_000).groupBy((F.col("id") % 1000).alias("k")).count(), "counts")
    left = _shuffle_files(spark) - before
    assert left
    stored(counts, "next")
    for _ in range(100):  # Spark deletes them in the background
        if not left:
            break
        time.sleep(0.1)
        left &= _shuffle_files(spark)
    assert not left
