"""Clustering against a plain version on small invented vectors."""

import hashlib
import math
import os

import numpy as np

from shelfcast.llm import centroids


def _plain(vectors, clusters, rounds):
    """The same clustering with Python's own integers."""
    kept = {k: [math.floor(256 * x) for x in v] for k, v in vectors}
    order = sorted(kept, key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())
    middle = [kept[k] for k in order[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda: {k: min((apart(v, c), i) for i, c in enumerate(middle)) for k, v in kept.items()}
    for _ in range(rounds):
        found = nearest()
        for i in range(len(middle)):
            own = [kept[k] for k, (_, c) in found.items() if c == i]
            if own:
                middle[i] = [sum(x) // len(own) for x in zip(*own)]
    return nearest(), middle


def _vectors():
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(12, 64))[rng.integers(0, 12, 400)] + 0.3 * rng.normal(size=(400, 64))
    rows[100:160] = rows[7]
    return [(k, v.tolist()) for k, v in enumerate(rows.astype(np.float32))]


def test_clusters_match_a_plain_version(spark, scratch):
    rows = _vectors()
    broken = [
        (1000, None), (1001, [0.5] * 63), (1002, [0.5] * 63 + [None]), (1003, [0.5] * 63 + [math.nan]),
        (1004, [0.5] * 63 + [math.inf]), (1005, []), (1006, [1e30] * 64),
    ]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows + broken], "vec_id long, embedding array<float>, cluster string, distance int")
    table.repartition(5).write.parquet(os.path.join(scratch, "embeddings.parquet"))
    found = {r.vec_id: r for r in centroids.vector_clusters(spark, scratch).collect()}
    nearest, middle = _plain(rows, 40, 5)
    assert {k: (r.distance, r.cluster) for k, r in found.items()} == nearest
    totals = {}
    for distance, cluster in nearest.values():
        totals[cluster] = totals.get(cluster, 0) + distance
    for r in found.values():
        assert (r.cluster_inertia, r.inertia) == (totals[r.cluster], sum(totals.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[r.cluster])).encode()).hexdigest()


def test_few_repeated_and_missing_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert centroids.clustered(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [5.0, 5.0]), (2, [-1.0, 0.001])]
    found = centroids.clustered(spark.createDataFrame(rows, schema), dimensions=2).collect()
    assert len(found) == 4 and {r.distance for r in found} == {0}
    assert len({r.cluster for r in found}) == 3


def test_only_changed_components_are_multiplied():
    rng = np.random.default_rng(3)
    vectors, old, new = (rng.integers(-300, 300, (n, 8)) for n in (50, 5, 5))
    new[1], new[2, :6] = old[1], old[2, :6]
    assert (centroids.moved(vectors @ old.T, vectors, new - old) == vectors @ new.T).all()
