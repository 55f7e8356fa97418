"""Sums over every subtree of a tree of any size and depth, by centroid decomposition.

A piece's centroid is a node below which at least half of the piece hangs, while no child has
half of it. What hangs from the centroid, itself included, counts for all nodes on the path
from the centroid up to the piece's top. Without the centroid the piece falls into parts of
at most half its weight, which are treated alike. So a chain of a million turns takes some
twenty rounds, not a million.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeflow.llm.common import stored

# Pieces of up to this many nodes are finished within a task; larger ones are split by Spark.
PIECE_NODES = 20_000


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values): each long column of ``values`` summed over the node's subtree, itself included.

    ``nodes`` has one row per node of one tree: node (binary), parent (null for the top), depth,
    weight (a positive number for the node plus the weights of its children), member and
    ``values``. ``member`` names a path that passes through the node, and ``paths`` has the
    node at each depth of it: member, depth, node, parent. An empty tree gives no rows.
    """
    # All nodes start in one piece with an empty name.
    state = nodes.withColumn("piece", F.substring("node", 1, 0))
    finished, added = [], []
    while True:
        size = state.groupBy("piece").agg(F.count("*").alias("size"), F.max("weight").alias("total"))
        large = stored(size.where(F.col("size") > PIECE_NODES).drop("size"), "large-pieces")
        finished.append(state.join(large, "piece", "left_anti"))
        if large.isEmpty():
            break
        parts = _split(state.join(large, "piece"), paths)
        on_path = F.col("total") <= 2 * F.col("weight")
        hanging = parts.where("node = centroid.node or child is not null").groupBy("piece").agg(*[F.sum(v).alias(v) for v in values])
        added.append(parts.where(on_path).select("piece", "node").join(hanging, "piece").select("node", *values))
        above = F.when(on_path & F.col("child").isNull(), F.col("centroid.weight")).otherwise(0)
        rest = parts.where("node != centroid.node").withColumn("weight", F.col("weight") - above)
        state = rest.withColumn("piece", F.coalesce("child", "piece")).select(state.columns)
    sums = functools.reduce(DataFrame.union, added, _sums_of_small_pieces(functools.reduce(DataFrame.union, finished), values))
    return sums.groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def _split(pieces: DataFrame, paths: DataFrame) -> DataFrame:
    """Add each piece's ``centroid``, and ``child``: the centroid's child at or above the node, if any."""
    # The nodes that bear at least half of a piece form one path from its top; the centroid ends it.
    bearing = pieces.where(F.col("total") <= 2 * F.col("weight"))
    centroids = bearing.groupBy("piece").agg(F.max_by(F.struct("node", "depth", "weight"), "depth").alias("centroid"))
    step = paths.select("member", F.col("depth").alias("_depth"), F.col("node").alias("child"), F.col("parent").alias("_parent"))
    below = (F.col("depth") >= F.col("_depth")) & (F.col("_parent") == F.col("centroid.node"))
    pieces = pieces.join(centroids, "piece").withColumn("_depth", F.col("centroid.depth") + 1)
    found = pieces.join(step, ["member", "_depth"], "left").withColumn("child", F.when(below, F.col("child")))
    return stored(found.drop("_depth", "_parent"), "split-pieces")


def _sums_of_small_pieces(pieces: DataFrame, values: list[str]) -> DataFrame:
    """Whole pieces dealt out to groups of some ``PIECE_NODES`` nodes, each summed in a task."""
    pieces = stored(pieces.select("piece", "node", "parent", "depth", *values), "small-pieces")
    groups = pieces.count() // PIECE_NODES + 1
    schema = T.StructType([pieces.schema["node"]] + [T.StructField(v, T.LongType()) for v in values])

    def sums(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("depth", kind="stable")
        place = {node: i for i, node in enumerate(group["node"])}
        parents = [place.get(p, -1) for p in group["parent"]]
        totals = sums_by_centroids(parents, group[values].to_numpy(np.int64))
        return pd.DataFrame(totals, columns=values).assign(node=group["node"].to_numpy())[["node", *values]]

    return pieces.groupBy(F.pmod(F.xxhash64("piece"), F.lit(groups))).applyInPandas(sums, schema)


def sums_by_centroids(parents: list[int], values: np.ndarray) -> np.ndarray:
    """Subtree sums of a forest whose rows come after their parents; -1 marks a top."""
    parents = list(parents)
    sums = np.zeros_like(values)
    size = [0] * len(parents)
    part = list(range(len(parents)))
    pieces = _by_part(range(len(parents)), parents, part)
    while pieces:
        piece = pieces.pop()
        for i in piece:
            size[i] = 1
        for i in reversed(piece):
            if parents[i] >= 0:
                size[parents[i]] += size[i]
        centroid = next(i for i in reversed(piece) if 2 * size[i] >= len(piece))
        above, node = [], centroid
        while node >= 0:
            above.append(node)
            node = parents[node]
        for i in piece:
            if parents[i] == centroid:
                parents[i] = -1
        parts = _by_part((i for i in piece if i != centroid), parents, part)
        upper = above[-1] if len(above) > 1 else None
        hanging = [i for p in parts if p[0] != upper for i in p]
        sums[above] += values[centroid] + values[hanging].sum(axis=0)
        pieces += parts
    return sums


def _by_part(nodes, parents: list[int], part: list[int]) -> list[list[int]]:
    """Nodes in lists by the top that their parents lead to, each list from the top down."""
    found: dict[int, list[int]] = {}
    for i in nodes:
        part[i] = i if parents[i] < 0 else part[parents[i]]
        found.setdefault(part[i], []).append(i)
    return list(found.values())
