"""Cut documents into shards that all have the mixture of the whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.llm.common import running_total, seeded_place, stored, table


def interleaved_shards(docs: DataFrame, shards: int = 16, seed: int = 29) -> DataFrame:
    """Assign each document to a shard by proportional stratified interleaving.

    Within a source, documents are ranked in seeded order; (rank + 1/2) / rows of the
    source is a document's place in the whole. Sorted by place, sources alternate in
    proportion everywhere, so equal cuts all have the mixture of the whole table.

    Returns doc_id, source, size (UTF-8 bytes of the text plus 1), text_crc32, law
    ('rows': shards differ by one row at most), shard, slot (place within the shard, from
    0) and grown_shard (null under this law). Null sources count as one source, null
    texts as empty; repeated rows are sharded one by one; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source")))
    rows = docs.select(
        "doc_id", "source", key.alias("source_key"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit(1).alias("one"),
    )
    rows = stored(rows, "shard-sizes")
    rows = rows.withColumn("mixed", seeded_place(seed, "doc_id", "text_crc32"))
    rows = running_total(rows, ["source_key"], F.col("mixed"), [F.col("mixed"), F.col("doc_id"), F.col("text_crc32")], "one", "rank")
    counts = rows.groupBy("source_key").agg(F.count("*").alias("source_rows"))
    rows = rows.join(counts, "source_key").withColumn("place", (2 * F.col("rank") + 1) / (2 * F.col("source_rows")))
    # Stored, since the order of repeated rows must not change between the two readings below.
    rows = stored(rows.withColumn("all", F.lit(0)), "shard-places")
    total = rows.groupBy("all").agg(F.count("*").alias("rows"))
    rows = running_total(rows, ["all"], F.col("place"), [F.col("place"), F.col("source_key"), F.col("rank")], "one", "position")
    rows = rows.join(F.broadcast(total), "all").withColumn("shard", F.expr(f"position * {shards} div rows").cast("int"))
    first = F.expr(f"(shard * rows + {shards - 1}) div {shards}")
    return rows.select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("position") - first).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_all_documents(spark, folder: str) -> DataFrame:
    """Shards 0 to 15 over the whole documents table."""
    return interleaved_shards(table(spark, folder, "documents")).drop("source")
