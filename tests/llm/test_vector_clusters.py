"""Clusters by bit planes equal the same rounds on plain Python integers."""

import hashlib
import math
import random

from aeflow.llm import vector_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(rows, clusters, rounds):
    """Each row's cluster, distance and centroid hash, by exact arithmetic."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in start[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for c in range(len(centroids)):
            mine = [v for (_, v), (_, n) in zip(kept, near) if n == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, names[n]) for (i, _), (d, n) in zip(kept, assign()))


def test_clusters_equal_plain_arithmetic(spark):
    rng = random.Random(5)
    single = lambda x: round(x * 4096) / 4096  # exact in single precision
    rows = [(i, [single(rng.gauss(i % 3, 1)) for _ in range(64)]) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(5)] + [rows[1], (200, [0.0] * 64), (201, [-3000.0] + [900.5] * 63)]
    # Vectors that are left out: of another length, null, not finite, or too large for exact distances.
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] + [1.0] * 63, [math.inf] * 64, [1e30] * 64]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + [(300 + i, v) for i, v in enumerate(odd)]], SCHEMA)
    got = vector_clusters.cluster_vectors(vectors.repartition(5), clusters=4, rounds=3).collect()
    want = expected(rows, 4, 3)
    assert sorted((r["vec_id"], r["cluster"], r["distance"], r["centroid_sha256"]) for r in got) == want
    assert {r["inertia"] for r in got} == {sum(d for _, _, d, _ in want)}
    assert all(r["cluster_inertia"] == sum(d for _, n, d, _ in want if n == r["cluster"]) for r in got)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(None, [0.5] * 64, "x"), (2, [-0.5] * 64, "x")], SCHEMA)
    got = vector_clusters.cluster_vectors(few, rounds=2).collect()
    assert sorted(r["cluster"] for r in got) == [0, 1] and {r["inertia"] for r in got} == {0}
    assert vector_clusters.cluster_vectors(few.limit(0)).collect() == []
