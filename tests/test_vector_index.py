"""Semantic news search against a comparison with all articles.  Articles and vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators.vector_index import NewsIndex

ARTICLES = "id long, ticker string, text array<double>"


def plain_neighbours(rows, k):
    usable = [(i, t, np.array(v, float)) for i, t, v in rows if t is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    usable = [(i, t, v / np.linalg.norm(v)) for i, t, v in usable]
    out = {}
    for i, t, v in usable:
        near = sorted((-round(float(v @ w), 9), j) for j, u, w in usable if u == t and j != i and len(w) == len(v))
        out[i] = [(j, -s) for s, j in near[:k]]
    return {i: found for i, found in out.items() if found}


def found(result):
    out: dict = {}
    for r in result.orderBy("id", "rank").collect():
        assert r.rank == len(out.setdefault(r.id, [])) + 1
        out[r.id].append((r.other_id, round(r.similarity, 9)))
    return out


def test_small_groups_are_exact(spark, tmp_path):
    draw = np.random.default_rng(1)
    rows = [(i, f"T{i % 4}", draw.normal(size=6).tolist()) for i in range(120)]
    rows += [(200 + i, "T1", rows[1][2]) for i in range(9)] + [(300, "T1", [4 * x for x in rows[1][2]]), (301, "T1", [1.0, 2.0]), (302, "T1", [2.0, 4.5])]
    odd = [(400, None, [1.0] * 6), (401, "T1", None), (402, "T1", []), (403, "T1", [0.0] * 6), (404, "T1", [1.0, None] * 3), (405, "T1", [float("nan")] * 6), (406, "ALONE", [1.0] * 6)]
    articles = spark.createDataFrame(rows + odd, ARTICLES)
    index = NewsIndex(spark, f"{tmp_path}/index", encode=lambda text: text)
    index.add(articles)
    assert found(index.search(articles)) == plain_neighbours(rows + odd, 5)
    # a known id is replaced, a new one is added, an unusable one leaves the index
    changed = [(5, "T1", rows[9][2]), (500, "T2", rows[2][2]), (9, "T1", None)]
    index.add(spark.createDataFrame(changed, ARTICLES))
    ids = {c[0] for c in changed}
    now = [r for r in rows + odd if r[0] not in ids] + changed
    assert found(index.search(spark.createDataFrame(now, ARTICLES))) == plain_neighbours(now, 5)


@pytest.mark.parametrize("topics", [40, 1])
def test_recall_over_many_cells(spark, tmp_path, topics):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(topics, 32))
    vectors = centres[draw.integers(0, topics, 6000)] + 0.7 * draw.normal(size=(6000, 32))
    articles = spark.createDataFrame([(i, "HOT", v.tolist()) for i, v in enumerate(vectors)], ARTICLES)
    index = NewsIndex(spark, f"{tmp_path}/index", encode=lambda text: text)
    index.add(articles, cell_size=300)
    assert index.pivots().count() == 20
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    likeness = unit @ unit.T
    np.fill_diagonal(likeness, -2)
    exact = np.argsort(-likeness, axis=1)[:, :5]
    got = found(index.search(articles))
    hits = sum(len({j for j, _ in got[i]} & set(exact[i].tolist())) for i in range(6000))
    print("recall", hits / 30_000)
    assert hits >= 0.9 * 30_000


def test_texts(spark, tmp_path):
    rows = [(1, "A", "profit warning at the chip maker"), (2, "A", "chip maker issues a profit warning"), (3, "A", "new stadium opens in spring"), (4, "A", None), (5, "B", "chip maker profit warning")]
    articles = spark.createDataFrame(rows, "id long, ticker string, text string")
    index = NewsIndex(spark, f"{tmp_path}/index")
    index.add(articles)
    got = index.search(articles.where("id = 1").withColumn("id", F.lit(99).cast("long")), k=2).collect()
    assert [r.other_id for r in sorted(got, key=lambda r: r.rank)] == [1, 2]
