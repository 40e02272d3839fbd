"""Clusters against the same rounds in plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

from pyspark.sql import functions as F

from reportflow.llm.centroid_clustering import cluster

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, k, rounds, n_parts):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == n_parts and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    for step in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids)) for _, v in kept]
        if step == rounds:
            return sorted((i, c, d) for (i, _), (d, c) in zip(kept, near, strict=True)), centroids
        for c in range(len(centroids)):
            if own := [v for (_, v), (_, n) in zip(kept, near, strict=True) if n == c]:
                centroids[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]


def check(spark, rows, k=5, rounds=3, n_parts=4):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(3)
    placed, centroids = cluster(table, k=k, rounds=rounds, n_parts=n_parts)
    want, want_centroids = plain(rows, k, rounds, n_parts)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in placed.collect()) == want
    assert centroids == want_centroids


def test_equals_plain_rounds(spark):
    rnd = random.Random(2)
    part = lambda: rnd.choice([0.0, 0.5, -0.5, -0.0078125, rnd.randint(-999, 999) / 512])
    rows = [(i, [part() for _ in range(4)]) for i in range(300)]
    rows += [(300, None), (301, []), (302, [1.0] * 3), (303, [1.0] * 5), (304, [1.0, None, 0.0, 0.0]), (305, [math.nan] * 4), (306, [math.inf, 0.0, 0.0, 0.0])]
    check(spark, rows + rows[:20] + [(i, [0.25] * 4) for i in range(400, 600)])


def test_equal_vectors_share_the_first_cluster_and_others_stay_empty(spark):
    check(spark, [(i, [0.5, -0.5, 0.0, 1.0]) for i in range(40)])


def test_fewer_vectors_than_centroids_and_none(spark):
    check(spark, [(1, [0.0] * 4), (2, [1.0] * 4)])
    placed, centroids = cluster(spark.createDataFrame([(1, None, "x")], SCHEMA))
    assert placed.collect() == [] and centroids == []
    assert [f.dataType.simpleString() for f in placed.schema] == ["bigint", "int", "bigint"]
