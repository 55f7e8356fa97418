"""Helpers shared by the operators of this package: word pattern, stored tables, running totals, components."""

from __future__ import annotations

import sys
import types

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeflow.session import new_run_dir

# A word is a run of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Rows of a seeded order are cut into this many hash ranges, so that no window ever
# holds a whole source.
ORDER_RANGES = 4096


def table(spark, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Cuts lineage in a way that survives lost executors: later steps read files, not
    shuffle output or executor memory. Shuffle files of finished steps would stay until the
    driver's JVM happens to collect its memory, so it is asked to do so here: otherwise
    those of all steps of a job pile up on the executors' disks.
    """
    path = new_run_dir(df.sparkSession, purpose)
    jvm = df.sparkSession.sparkContext._jvm
    jvm.System.gc()
    df.write.parquet(path)
    jvm.System.gc()
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete what :func:`stored` wrote for these tables, once nothing reads them any more."""
    jvm = tables[0].sparkSession.sparkContext._jvm
    conf = tables[0].sparkSession.sparkContext._jsc.hadoopConfiguration()
    for df in tables:
        path = jvm.org.apache.hadoop.fs.Path(df.stored_at)
        path.getFileSystem(conf).delete(path, True)


# Rows of a few numbers each that may be sent to every executor: some 12 MB.
BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark a stored table of a few numeric columns for broadcast if its row count allows it.

    Beyond that, a join with it shuffles both sides.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def text_hash(text: Column) -> Column:
    """Hash of a text; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def identified(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, with ``id`` and ``hash``.

    The two tell documents apart also where a doc_id is missing or has several texts, and
    no column of the documents can clash with one that is joined to them.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(row.alias("row"), F.col("doc_id").cast("long").alias("id"), text_hash(F.col("text")).alias("hash"))


def restored(rows: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` from rows of :func:`identified`, with a new text where ``text`` is not null.

    A column n_chars, if there is one, follows the text.
    """
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns}
    if text is not None:
        rows = rows.withColumn("changed", text)
        columns["text"] = F.coalesce("changed", columns["text"])
        if "n_chars" in columns:
            columns["n_chars"] = F.coalesce(F.char_length("changed").cast(docs.schema["n_chars"].dataType), columns["n_chars"])
    return rows.select(*[column.alias(c) for c, column in columns.items()])


def word_count(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, group: list[str], place: Column, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the group.

    ``place`` is a number in [0, 1) that rises with ``order`` and spreads rows evenly. It
    cuts each group into ranges; windows run inside a range, and range totals are summed
    over the few ranges. So a group that holds most rows is still worked on in parallel.
    ``group`` columns must not be null.
    """
    df = df.withColumn("_range", F.least(F.floor(place * ORDER_RANGES), F.lit(ORDER_RANGES - 1)).cast("int"))
    keys = [*group, "_range"]
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    totals = totals.select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return df.join(totals, keys).withColumn(name, F.col("_before") + F.col("_inside")).drop("_range", "_before", "_inside")


def seeded_place(seed: int, *columns: str) -> Column:
    """A reproducible pseudo-random number in [0, 1) for each row."""
    mixed = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.shiftrightunsigned(mixed, 11) / F.lit(float(1 << 53))


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph given as pairs.

    Returns (node, component) for every node of a pair that is not its component's
    smallest; ``component`` is that smallest node. Alternates two steps until nothing
    changes: each node's larger neighbours are tied to its smallest neighbour, then its
    smaller ones. Minima are combined before each shuffle, and no node's neighbours are
    ever gathered. The edges of each round are written to the shared folder.
    """
    pairs = edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo")
    )
    pairs = stored(pairs.distinct(), "edges")
    state = _fingerprint(pairs)
    while state[0]:
        both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(pairs.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = larger.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
        smaller = larger.withColumnRenamed("hi", "u").join(least, "u")
        smaller = smaller.select(F.col("lo").alias("hi"), F.col("m").alias("lo")).union(least.select("u", "m"))
        pairs = stored(smaller.where("hi != lo").distinct(), "edges")
        before, state = state, _fingerprint(pairs)
        if state == before:
            break
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _fingerprint(pairs: DataFrame) -> tuple:
    mixed = F.xxhash64("hi", "lo")
    # A sum of longs would overflow at some 16 million pairs.
    total = F.sum(F.shiftrightunsigned(mixed, 24).cast("decimal(38,0)"))
    return tuple(pairs.agg(F.count("*"), total, F.bit_xor(mixed)).first())


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as this Python worker, which serves many tasks."""
    module = sys.modules.setdefault("_llm_worker_cache", types.ModuleType("_llm_worker_cache"))
    return vars(module).setdefault(name, {})
