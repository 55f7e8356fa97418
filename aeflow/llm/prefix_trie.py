"""The trie of conversation openings: what conversations share from their first turn on."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeflow.llm.common import stored
from aeflow.llm.tree_rollup import subtree_sums

# Conversation ids are joined to text in blocks of this many consecutive numbers.
ID_BLOCK = 1000


def running(rows: DataFrame, group: str, order: list[str], how: Callable, join: Callable, columns: dict[str, Column]) -> DataFrame:
    """Add each column's aggregate ``how`` over the group's rows up to this one.

    Rows carry ``_range``, numbers of ranges that rise with the order. Windows run inside a
    range, and ``join`` adds what earlier ranges of the group had, so a group that holds most
    rows is still worked on in parallel.
    """
    parts = rows.groupBy(group, "_range").agg(*[how(c).alias(n) for n, c in columns.items()])
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select(group, "_range", F.struct(*[how(n).over(before).alias(n) for n in columns]).alias("_earlier"), F.count("*").over(before).alias("_n"))
    earlier = earlier.where("_n > 0").drop("_n")  # only groups cut by a range's start: no more rows than ranges
    inside = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({n: how(c).over(inside) for n, c in columns.items()}).join(F.broadcast(earlier), [group, "_range"], "left")
    return rows.withColumns({n: F.coalesce(join(F.col(n), F.col(f"_earlier.{n}")), F.col(n)) for n in columns}).drop("_earlier")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): each conversation's turns numbered from 1.

    They are ordered by ``turn``, null first; turns with one number by role, then text. A null
    role or text becomes empty, and rows without conv_id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role, text)
    rows = stored(rows.repartitionByRange("conv_id", "turn").withColumn("_range", F.spark_partition_id()), "turns")
    rows = running(rows, "conv_id", ["turn", "role", "text"], F.sum, lambda a, b: a + b, {"place": F.lit(1)})
    return rows.select("conv_id", "place", "role", "text")


def _node(first: Column, second: Column) -> Column:
    """Two longs as 16 bytes."""
    return F.unhex(F.concat(*[F.lpad(F.hex(c), 16, "0") for c in (first, second)]))


def opening_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(member, depth, node, parent, n_bytes): the trie node of each opening of each conversation.

    A node is named by 128 bits that all its turns and their places are mixed into, so equal
    openings meet in one node without any text being compared or shuffled.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    marks = [F.xxhash64(F.lit(i), *said).alias(f"mark{i}") for i in (1, 2)]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = turns.where("conv_id is not null").select("conv_id", "turn", size, *marks)
    rows = stored(rows.repartitionByRange("conv_id", "turn").withColumn("_range", F.spark_partition_id()), "turn-marks")
    order = ["turn", "mark1", "mark2"]
    rows = running(rows, "conv_id", order, F.sum, lambda a, b: a + b, {"depth": F.lit(1)})
    rows = rows.withColumns({f"mark{i}": F.xxhash64(f"mark{i}", "depth") for i in (1, 2)})
    xor = lambda a, b: a.bitwiseXOR(b)
    rows = running(rows, "conv_id", ["depth"], F.bit_xor, xor, {"node1": F.col("mark1"), "node2": F.col("mark2")})
    parent = _node(xor(F.col("node1"), F.col("mark1")), xor(F.col("node2"), F.col("mark2")))
    rows = rows.select(F.col("conv_id").alias("member"), "depth", _node(F.col("node1"), F.col("node2")).alias("node"), parent.alias("parent"), "n_bytes")
    zero = F.lit(0).cast("long")
    tops = conversations.select("conv_id", zero, _node(zero, zero), F.lit(None).cast("binary"), zero)
    return stored(rows.union(tops), "opening-paths")


def ids_sha256(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the hash of each node's ids in numeric order, joined by commas.

    Ids become text in blocks, in parallel; as SHA-256 runs from start to end, one task then
    reads a node's blocks, one after another, however many there are.
    """
    block = F.floor(F.col("member") / ID_BLOCK).alias("block")
    ids = F.array_join(F.array_sort(F.collect_set("member")).cast("array<string>"), ",").alias("ids")
    blocks = ends.groupBy("node", block).agg(ids).repartition("node").sortWithinPartitions("node", "block")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for next_node, text in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if next_node == node:
                    digest.update(b",")
                else:
                    done += [(node, digest.hexdigest())] if node else []
                    node, digest = next_node, hashlib.sha256()
                digest.update(text.encode())
            yield _hashed(done)
        yield _hashed([(node, digest.hexdigest())] if node else [])

    return blocks.mapInArrow(hashes, "node binary, ends_sha256 string")


def _hashed(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of conversations, the empty one included.

    ``turns`` holds conv_id, turn, role and text; ``conversations`` holds the conv_id of all
    conversations once, those without turns too. Turns are ordered by ``turn``, null first,
    and of one number in an order that their role and text decide. A null role or text counts
    as empty, rows without conv_id are left out, and repeated rows are turns of their own.
    Members of a node are the conversations that start with its turns.

    Returns conv_id (the smallest member), depth (number of turns), parent_conv_id (null for
    the top), n_convs (members), n_children, n_leaves (nodes without children in the subtree),
    saved_tokens (UTF-8 bytes that storing each shared turn once saves in the subtree) and
    ends_sha256 (a hash of the ids of members that end here, '' for none). No conversations
    give an empty result. Other columns are not read.
    """
    paths = opening_paths(turns, conversations)
    ends = stored(paths.groupBy("member").agg(F.max("depth").alias("length"), F.max_by("node", "depth").alias("node")), "conversation-ends")
    passing = paths.join(ends.select("member", "length"), "member")
    nodes = passing.groupBy("node").agg(
        F.min("member").alias("member"),
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.first("n_bytes").alias("n_bytes"),
        F.count("*").alias("n_convs"),
        # All turns from here on of all members: the weights of the subtree's nodes, each n_convs.
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    nodes = stored(nodes, "openings")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    leaves = (F.col("n_children") == 0).cast("long")
    nodes = stored(nodes.withColumns({"n_leaves": leaves, "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes")}), "openings")
    values = ["n_leaves", "saved_tokens"]
    sums = subtree_sums(nodes.drop("n_bytes", "n_convs", "n_children"), paths, values)
    # Many openings may share a parent; adaptive execution splits such a join key.
    parents = nodes.select(F.col("node").alias("parent"), F.col("member").alias("parent_conv_id"))
    found = nodes.drop(*values).join(sums, "node").join(ids_sha256(ends), "node", "left").join(parents, "parent", "left")
    ended = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return found.select(F.col("member").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", *values, ended)
