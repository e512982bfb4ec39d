"""K-means over integer vectors equals a plain loop over all vectors and centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.clusters import cluster_vectors, squared_distances

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, scale, seed):
    vectors = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    centres = [v for _, v in sorted(vectors, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (gap(v, centres[c]), c))
    for _ in range(rounds):
        mine = [[] for _ in centres]
        for _, v in vectors:
            mine[nearest(v)].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(mine, centres)]
    found = [(i, nearest(v), gap(v, centres[nearest(v)])) for i, v in vectors]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, sum(e for _, b, e in found if b == c), sum(e for *_, e in found), digest[c]) for i, c, d in found)


def test_equals_a_plain_loop(spark):
    draw = random.Random(5)
    single = lambda x: float(np.float32(x))
    rows = [(i, [single(draw.gauss(i % 3, 0.4)) for _ in range(4)]) for i in range(120)]
    rows += [(7, rows[7][1]), (200, rows[0][1]), (201, [0.0] * 4), (202, [single(-9000.5)] * 4)]
    odd = [(300, None), (301, []), (302, [1.0] * 3), (303, [1.0, None, 1.0, 1.0]), (304, [1.0, float("nan"), 1.0, 1.0]),
           (305, [float("inf")] * 4), (306, [3e30] * 4)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], SCHEMA).repartition(5)
    for clusters, rounds in ((6, 3), (1, 1), (500, 2)):
        got = cluster_vectors(table, clusters, rounds, dimensions=4, scale=16, seed=2)
        assert sorted(map(tuple, got.collect())) == plain_clusters(rows, clusters, rounds, 16, 2)


def test_table_sums_are_exact():
    draw = np.random.default_rng(3)
    for high in (5, 2 ** 27 - 1):
        rows, centres = draw.integers(-high, high, (50, 64)), draw.integers(-high, high, (7, 64))
        assert (squared_distances(rows, centres) == np.square(rows[:, None] - centres).sum(axis=2)).all()


def test_empty_tables_and_null_ids(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), 4, 5, dimensions=2).collect() == []
    nobody = spark.createDataFrame([(None, [0.0, 1.0], ""), (None, [1.0, 1.0], "")], SCHEMA)
    assert [r.cluster for r in cluster_vectors(nobody, 4, 5, dimensions=2).collect()] == [0, 0]
    named = nobody.withColumn("vec_id", F.when(F.col("embedding")[0] > 0, 1))
    assert {r.vec_id: r.distance for r in cluster_vectors(named, 4, 0, dimensions=2, scale=2).collect()} == {1: 0, None: 4}
