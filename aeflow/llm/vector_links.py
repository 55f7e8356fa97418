"""Near-duplicate vectors by an exact range join in a metric space."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.llm.common import components, stored, table

MIN_COSINE = 0.93
# Pivots are a bounded sample; they decide how rows are dealt out, not what is found.
PIVOTS = 16
# Rows of a cell on either side of one comparison.
BLOCK_ROWS = 2048
ROUNDING = 1e-9


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors of length 1 in double precision, one a row."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # else squares of extreme values over- or underflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def local_components(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links reach from it."""
    root = np.arange(len(close))
    seen = np.zeros(len(close), bool)
    for start in range(len(close)):
        if not seen[start]:
            front = np.array([start])
            seen[start] = True
            while len(front):
                root[front] = start
                front = np.flatnonzero(close[front].any(axis=0) & ~seen)
                seen[front] = True
    return root


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, pivots: int = PIVOTS) -> DataFrame:
    """Vectors of the same label that are at least ``min_cosine`` alike, and their groups.

    ``vectors`` has vec_id, embedding and label. Returns vec_id, n_links (other vectors
    linked directly), component_id (smallest vec_id reachable) and kept (its own
    component_id).

    On unit vectors the cosine bound is a distance r. Each vector belongs to the cell of its
    nearest pivot. By the triangle inequality, a vector can only be within r of another
    cell's members if that cell's pivot is at most 2 r farther away than its own; it is
    copied there. Cells are compared independently; large cells in blocks. Only counts and
    a spanning set of links leave a comparison.

    Vectors of other lengths are not compared. Null labels, and vectors that are null,
    empty, zero or hold null or non-finite numbers link with nothing. Equal vectors are
    compared once for all. Rows with the same or no vec_id count one by one in n_links.
    """
    radius = math.sqrt(2 - 2 * min_cosine)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("v"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", number) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(valid, F.transform("v", lambda x: x + 0.0)))
    usable = rows.where("v is not null")
    classes = usable.groupBy("label", "v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("class", F.monotonically_increasing_id()), "vector-classes")

    sample = classes.select("v").orderBy(F.xxhash64("v")).limit(pivots).toPandas()["v"]
    by_size = {n: unit_vectors(g) for n, g in sample.groupby(sample.map(len))}
    fields = "class long, copies long, label string, v array<double>, size int, cell int, home boolean"

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["v"].map(len)):
                unit, points = unit_vectors(group["v"]), by_size.get(size)
                far = np.zeros((len(group), 1)) if points is None else np.sqrt(np.maximum(0, 2 - 2 * unit @ points.T))
                own = far.argmin(axis=1)
                near = far <= far.min(axis=1, keepdims=True) + 2 * radius + ROUNDING
                # A pair is found in the later of its two cells.
                near &= np.arange(far.shape[1]) >= own[:, None]
                row, cell = np.nonzero(near)
                out = group.iloc[row][["class", "copies", "label", "v"]]
                yield out.assign(size=size, cell=cell, home=cell == own[row])

    dealt = classes.select("class", "copies", F.col("label").cast("string").alias("label"), "v").mapInPandas(deal, fields)
    dealt = stored(dealt, "vector-cells")
    key = ["label", "size", "cell"]
    blocks = lambda n: F.ceil(n / BLOCK_ROWS).cast("int")
    counts = dealt.groupBy(*key).agg(F.sum(F.col("home").cast("long")).alias("homes"), F.count("*").alias("all"))
    counts = counts.where("homes > 0").select(*key, blocks(F.col("homes")).alias("rows"), blocks(F.col("all")).alias("columns"))
    dealt = dealt.join(counts, key)
    place = F.pmod(F.xxhash64("class"), F.lit(1 << 30))
    left = dealt.where("home").select("*", (place % F.col("rows")).alias("a"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("b"), F.lit(True).alias("left"))
    right = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("a"), (place % F.col("columns")).alias("b"), F.lit(False).alias("left"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        one, two = group[group["left"]], group[~group["left"]]
        if not len(one) or not len(two):
            return pd.DataFrame({"class": [], "links": [], "root": []})
        a, b = one["class"].to_numpy(), two["class"].to_numpy()
        close = unit_vectors(one["v"]) @ unit_vectors(two["v"]).T >= min_cosine
        close &= a[:, None] != b
        # Home rows meet each other from both sides, so only copied rows are counted by column.
        home = two["home"].to_numpy()
        links = np.concatenate((close @ two["copies"].to_numpy(), np.where(home, 0, one["copies"].to_numpy() @ close)))
        both = np.zeros((len(a) + len(b),) * 2, bool)
        both[: len(a), len(a) :] = close
        both |= both.T
        ids = np.concatenate((a, b))
        out = pd.DataFrame({"class": ids, "links": links, "root": ids[local_components(both)]})
        return out[both.any(axis=1)]

    found = left.unionByName(right).groupBy(*key, "a", "b").applyInPandas(compare, "class long, links long, root long")
    found = stored(found, "vector-links")
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    reps = classes.select("class", "rep")
    pairs = found.where("class != root").select("class", "root").distinct()
    pairs = pairs.join(reps, "class").select("root", F.col("rep").alias("x")).join(reps.withColumnRenamed("class", "root"), "root")
    groups = components(pairs.where("x is not null and rep is not null"), "x", "rep")
    classes = classes.join(links, "class", "left").join(groups, F.col("rep") == F.col("node"), "left")
    classes = classes.select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "rep").alias("c"))
    out = rows.join(classes, ["label", "v"], "left")
    component = F.coalesce("c", "vec_id")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def link_all_vectors(spark, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole embeddings table."""
    return link_vectors(table(spark, folder, "embeddings"))
