"""Mix sources to target weights: integer block quotas by highest quotients, then seeded block selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeflow.llm.common import identified, restored, running_total, seeded_place, stored, table, text_hash, word_count

# Words of one block: the unit in which the mix is shared out.
BLOCK_WORDS = 32
# A source is repeated at most this often.
MAX_REPEATS = 3
# Weights given to the sources in code point order, repeating.
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source should give.

    ``sizes`` has one row per source: source_key, source_size. The sources share the sum
    of all sizes by weight; a source's target stops at ``max_repeats`` times its size and
    the rest shares the excess by weight until none is above. The level at which this
    ends is found in one pass: sources are capped in the order of size to weight.
    """
    number = F.row_number().over(Window.orderBy("source_key")) - 1
    df = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))
    df = df.withColumn("cap", F.col("source_size") * max_repeats)
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    earlier, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    df = df.withColumn("total", F.sum("source_size").over(everything))
    df = df.withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(earlier), F.lit(0))) / F.sum("weight").over(onward))
    # The first source that does not reach its cap sets the level for all after it.
    free = F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))
    df = df.withColumn("level", F.first(free, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    target = F.coalesce(F.least(F.col("level") * F.col("weight"), F.col("cap").cast("double")), F.col("cap").cast("double"))
    return df.select("source_key", "source_size", "total", target.alias("target"))


def shard_quotas(targets: DataFrame, shards: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Whole blocks of each source in each shard: source_key, shard, blocks.

    Sainte-Laguë: a source's k-th block has the quotient target / (2k - 1), and the
    highest quotients get the blocks. More blocks never take one away from a source, so
    the quota of a shard is what the source gains when that shard is added to those
    before it, and every shard is close to the target mix. Blocks that are certain to be
    won are counted by division; only the few around the limit are ranked, at most about
    three for each source.
    """
    sources = F.count("*").over(Window.partitionBy())
    df = targets.withColumn("sources", sources).withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    df = df.withColumn("seats", F.round(F.col("total") / block_words * F.col("cut") / shards).cast("long"))

    def won(seats):
        return F.floor(F.col("target") * seats / F.col("total") + 0.5)

    sure = F.when(F.col("seats") > F.col("sources"), won(F.col("seats") - F.col("sources"))).otherwise(F.lit(0))
    df = df.where("total > 0").withColumn("sure", sure.cast("long")).withColumn("most", won(F.col("seats") + F.col("sources")).cast("long"))
    left = df.groupBy("cut").agg((F.first("seats") - F.sum("sure")).alias("left"))
    close = df.where("most > sure").withColumn("k", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))))
    rank = F.row_number().over(Window.partitionBy("cut").orderBy(F.desc(F.col("target") / (2 * F.col("k") - 1)), "source_key", "k"))
    more = close.withColumn("rank", rank).join(left, "cut").where("rank <= left").groupBy("source_key", "cut").agg(F.count("*").alias("more"))
    reached = df.join(more, ["source_key", "cut"], "left").withColumn("reached", F.col("sure") + F.coalesce("more", F.lit(0)))
    before = F.lag("reached", 1, 0).over(Window.partitionBy("source_key").orderBy("cut"))
    return reached.select("source_key", (F.col("cut") - 1).alias("shard"), (F.col("reached") - before).alias("blocks"))


def mix_sources(docs: DataFrame, shards: int = 16, block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, size (words), source, source_size, target (words wanted of the
    source), taken (words taken, repeats counted), parts (the words that each shard takes,
    as a list of shard and words) and text_hash. Each source's documents form a stream in
    seeded order, cut into blocks of equal words. Shard after shard takes its quota of
    blocks from where the one before it ended, again from the start when the stream ends.
    So a document is taken whole up to three times, and at most one document of a source
    in part.

    Null sources count as one source, the last; null or empty texts have size 0 and give
    nothing; an empty table gives an empty result. Other columns are ignored.
    """
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source")))
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("source_key"), text_hash(F.col("text")).alias("text_hash"))
    rows = stored(rows, "mix-sizes")
    targets = source_targets(rows.groupBy("source_key").agg(F.sum("size").alias("source_size")))
    quotas = shard_quotas(targets, shards, block_words)
    so_far = F.sum("blocks").over(Window.partitionBy("source_key").orderBy("shard")) * block_words
    ends = quotas.select("source_key", F.struct("shard", so_far.alias("words")).alias("end"))
    ends = ends.groupBy("source_key").agg(F.sort_array(F.collect_list("end")).alias("ends"))
    wanted = targets.join(ends, "source_key", "left")
    rows = rows.withColumn("place", seeded_place(seed, "doc_id", "text_hash"))
    rows = running_total(rows, ["source_key"], F.col("place"), [F.col("place"), F.col("doc_id"), F.col("text_hash")], "size", "start")

    def words_before(end: Column) -> Column:
        """Words of the document among the stream's first ``end``, repeats counted."""
        first = [F.col("start") + F.col("source_size") * k for k in range(MAX_REPEATS)]
        return sum(F.greatest(F.lit(0), F.least(F.col("size"), end - x)) for x in first)

    reached = F.transform("ends", lambda x: F.struct(x["shard"].alias("shard"), words_before(x["words"]).alias("words")))
    rows = rows.join(wanted, "source_key").withColumn("reached", F.coalesce(reached, F.array().cast("array<struct<shard:int,words:bigint>>")))
    gained = F.transform("reached", lambda x, k: F.struct(x["shard"].alias("shard"), (x["words"] - F.coalesce(F.get("reached", k - 1)["words"], F.lit(0))).alias("words")))
    taken = F.coalesce(F.try_element_at("reached", F.lit(-1))["words"], F.lit(0)).cast("long")
    return rows.select(
        "doc_id", "size", "source", "source_size", "target", taken.alias("taken"), F.filter(gained, lambda x: x["words"] > 0).alias("parts"), "text_hash"
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as its words are taken.

    The one document of a source that is taken in part comes whole if half of it or more
    is taken. Documents without words carry no weight in the mix and stay once. Rows equal
    in doc_id and text are treated alike. Columns stay as they are.
    """
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(F.lit(1)).cast("int")
    copies = mix_sources(docs, **options).groupBy(F.col("doc_id").cast("long").alias("doc_id"), "text_hash").agg(F.max(times).alias("times"))
    kept = identified(docs).join(copies.where("times > 0"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    return restored(kept.withColumn("n", F.explode(F.sequence(F.lit(1), F.col("times")))), docs)


def mix_all_documents(spark, folder: str) -> DataFrame:
    """The mix over the whole documents table."""
    return mix_sources(table(spark, folder, "documents")).drop("source", "parts", "text_hash")
