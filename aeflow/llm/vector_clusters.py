"""Exact k-means on integer vectors whose dot products are counted bit by bit.

Each component becomes an integer of a few bits in two's complement. Bit i of all
components of a vector is packed into one 64-bit word, its i-th bit plane. The dot product
of two vectors is then the sum, over all pairs of planes, of the number of bits set in both,
times the worth of the two bits. No rounding is involved, so results never depend on how
rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeflow.llm.common import stored, table

COMPONENTS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
# With integers of at most 28 bits, squared distances fit a long.
MAX_BITS = 28


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The ``bits`` planes of each row of 64 integers, lowest bit first."""
    planes = [np.packbits((values >> i & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8") for i in range(bits)]
    return np.hstack(planes)


def plane_worth(bits: int) -> list[int]:
    """What a set bit of each plane adds; the highest one is the sign."""
    return [1 << i for i in range(bits - 1)] + [-(1 << (bits - 1))]


def integers(planes: np.ndarray) -> np.ndarray:
    """The rows of 64 integers that were packed into planes."""
    bits = np.unpackbits(planes.view(np.uint8), axis=1, bitorder="little").reshape(*planes.shape, COMPONENTS)
    return sum(worth * bits[:, i].astype(np.int64) for i, worth in enumerate(plane_worth(planes.shape[1])))


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``left`` with all rows of ``right``, both as planes."""
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(plane_worth(left.shape[1])):
        for j, b in enumerate(plane_worth(right.shape[1])):
            total += a * b * np.bitwise_count(left[:, i, None] & right[None, :, j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's nearest centroid, the smaller one if tied, and the squared distance."""
    own = (integers(planes) ** 2).sum(axis=1)
    theirs = (integers(centroids) ** 2).sum(axis=1)
    squared = own[:, None] - 2 * dot_products(planes, centroids) + theirs
    best = squared.argmin(axis=1)
    return best, squared[np.arange(len(best)), best]


def _planes_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(len(column), -1)


def packed_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> tuple[DataFrame, int]:
    """(key, planes) of every usable vector, stored, and the number of planes."""
    largest = F.lit(float((1 << (MAX_BITS - 1)) - 1) / scale)
    # NaN is greater than any number.
    usable = (F.size(vector) == COMPONENTS) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= largest, F.lit(False)))
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(usable)
    low, high = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    bits = 1 + max(int(np.floor(scale * x)).bit_length() for x in (low or 0.0, high or 0.0))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(scale * batch["vector"].flatten().to_numpy()).astype(np.int64)
            planes = bit_planes(values.reshape(-1, COMPONENTS), bits)
            yield pa.record_batch([batch["key"], pa.array([p.tobytes() for p in planes], pa.binary())], names=["key", "planes"])

    schema = T.StructType([rows.schema["key"], T.StructField("planes", T.BinaryType())])
    return stored(rows.mapInArrow(pack, schema), "bit-planes"), bits


def moved_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays.

    Every task adds up its own rows, so a cluster that holds most vectors is still summed in
    parallel, and only one row per cluster and component reaches the driver.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), COMPONENTS), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            planes = _planes_of(batch["planes"])
            cluster, _ = nearest(planes, centroids)
            values = integers(planes)
            for c in range(len(centroids)):
                sums[c] += values[cluster == c].sum(axis=0)
            counts += np.bincount(cluster, minlength=len(centroids))
        yield pa.record_batch([pa.array(range(len(centroids)), pa.int32()), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    parts = packed.select("planes").mapInArrow(add_up, "cluster int, n long, sums array<long>").where("n > 0")
    exact = "decimal(38,0)"
    parts = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
    totals = parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast(exact)).alias("total"), F.sum("n").alias("n"))
    values = integers(centroids)
    for row in totals.collect():
        values[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return bit_planes(values, centroids.shape[1])


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, scale: int = SCALE, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The cluster of every vector of 64 numbers, after a fixed number of rounds.

    Components x count as floor(scale * x). The first centroids are the vectors with the
    smallest SHA-256 of ``seed:key``. Returns (key, cluster, distance, cluster_inertia,
    inertia, centroid_sha256): the squared distance to the cluster's centroid, its sum over
    the cluster and over all, and a hash of the centroid's components.

    Vectors that are null, have another length, or hold a null, a non-finite component or one
    of 2^27 / scale or more are left out. Repeated rows and keys count one by one; a null key
    hashes as ''. With fewer vectors than clusters, each starts one. An inertia too large for a
    long is null. Other columns are not read; an empty table gives an empty result.
    """
    packed, bits = packed_vectors(vectors, key, vector, scale)
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = packed.select(mark.alias("mark"), "planes").orderBy("mark", "planes").limit(clusters).collect()
    centroids = np.frombuffer(b"".join(r["planes"] for r in first), "<u8").reshape(-1, bits)
    for _ in range(rounds if first else 0):
        centroids = moved_centroids(packed, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_planes_of(batch["planes"]), centroids)
            yield pa.record_batch([batch["key"], pa.array(cluster, pa.int32()), pa.array(distance)], names=[key, "cluster", "distance"])

    schema = T.StructType([vectors.schema[key], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    assigned = stored(packed.mapInArrow(assign, schema), "vector-clusters")
    sums = {r["cluster"]: int(r["s"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    fits = lambda n: n if n < 1 << 63 else None
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in integers(centroids).tolist()]
    about = [(c, fits(s), fits(sum(sums.values())), names[c]) for c, s in sums.items()]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_all_vectors(spark, folder: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return cluster_vectors(table(spark, folder, "embeddings"))
