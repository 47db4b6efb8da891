"""Clusters against a plain computation in whole numbers."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from starforge.llm import clusters, jobs


def plain_clusters(rows: list[tuple[int, list[float]]], k: int = 16, rounds: int = 3) -> dict[int, tuple[int, int]]:
    whole = {i: [int(np.floor(64 * float(x))) for x in v] for i, v in rows}
    first = sorted(whole, key=lambda i: sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [whole[i] for i in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for v in whole.values():
            members.setdefault(near(v)[1], []).append(v)
        for n, found in members.items():
            centroids[n] = [sum(x) // len(found) for x in zip(*found)]
    return {i: near(v)[::-1] for i, v in whole.items()}, centroids


def test_clusters_equal_a_plain_computation(spark, data_dir):
    root = str(data_dir / "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()]
    wanted, centroids = plain_clusters(rows)
    found = {r["vec_id"]: r for r in jobs.embedding_clusters(spark, root).collect()}
    assert {i: (r["cluster"], r["distance"]) for i, r in found.items()} == wanted
    for r in found.values():
        assert r["cluster_inertia"] == sum(d for c, d in wanted.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in wanted.values())
        assert r["centroid_sha256"] == sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_odd_vectors_take_no_part_and_few_start_their_own_clusters(spark):
    good = [1.5, -0.01, 2.0]
    rows = [(1, good), (1, good), (2, None), (3, []), (4, [1.0, None, 2.0]), (5, [1.0, float("nan"), 2.0]),
            (6, [1.0, float("-inf"), 2.0]), (7, [1.0] * 4), (None, [0.0] * 3), (8, [3e38] * 3)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    found = clusters.cluster(table, size=3, axes=2).collect()
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in found) == [(0, 0), (1, 0), (1, 0)]
    assert {tuple(r["centroid"]) for r in found} == {(96, -1, 128), (0, 0, 0)}
    assert clusters.cluster(table.limit(0)).count() == 0


def test_few_centroids_are_compared_and_none_is_missed():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-300, 300, (40, 64))
    x = centroids[rng.integers(0, 40, 3000)] + rng.integers(-40, 40, (3000, 64))
    x[:20] = (centroids[:20] + centroids[1:21]) // 2
    mean = x.mean(axis=0)
    axes = np.linalg.eigh(np.cov(x.T))[1][:, ::-1][:, :16]
    best, distance, compared = clusters.nearest_centroids(
        x, *clusters.rotate(x, mean, axes), centroids, *clusters.rotate(centroids, mean, axes))
    every = ((x[:, None] - centroids) ** 2).sum(axis=2)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert compared < 0.1 * every.size
