"""Clusters of vectors against a plain version that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from ledgerflow.llm import clustering, jobs


def plain_clusters(rows):
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256 of every usable row."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:16]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = {k: sum(d for _, c, d in found if c == k) for k in range(16)}
    return sorted((i, k, d, total[k], sum(total.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                  for i, k, d in found)


def test_clusters_equal_those_of_all_comparisons(spark, scratch):
    rng = random.Random(3)
    groups = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(9)]
    rows = [(i, [rng.gauss(x, 0.02) for x in groups[i % 9]]) for i in range(700)]
    # One vector that many rows share, ties, large components, and rows that can't be used.
    rows += [(1000 + i, groups[0]) for i in range(300)] + [(2000, [3000.5] * 64), (2001, [-1e6] + [0.0] * 63)]
    rows += [(3000, None), (3001, []), (3002, [0.1] * 63), (3003, [None] + [0.1] * 63), (3004, [math.nan] + [0.1] * 63),
             (3005, [math.inf] + [0.1] * 63)]
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame([(*r, 0) for r in rows], schema).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    assert sorted(map(tuple, jobs.vector_clusters(spark, scratch).collect())) == plain_clusters(rows)
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/embeddings.parquet")
    assert jobs.vector_clusters(spark, f"{scratch}/none").count() == 0


def test_curve_steps_to_a_neighbour():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    places = clustering.hilbert_positions(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_boxes_leave_out_only_far_centroids():
    rng = np.random.default_rng(2)
    left_out = 0
    for _ in range(200):
        x = rng.integers(-20, 20, 4) + rng.integers(0, 9, (10, 4))
        centroids = rng.integers(-30, 30, (6, 4))
        possible = clustering.candidates(x.min(0)[None], x.max(0)[None], centroids)[0]
        distances = ((x[:, None] - centroids) ** 2).sum(2)
        assert possible[np.nonzero(distances == distances.min(1)[:, None])[1]].all()
        left_out += (~possible).sum()
    assert left_out > 300


def test_distances_of_long_vectors_are_exact():
    x = np.array([[1 << 27, 5, -(1 << 27)], [0, 0, 1]])
    assert clustering.squared_distances(x, -x).tolist() == [[4 * ((1 << 55) + 25), (1 << 54) + 25 + ((1 << 27) - 1) ** 2],
                                                            [(1 << 54) + 25 + ((1 << 27) - 1) ** 2, 4]]
