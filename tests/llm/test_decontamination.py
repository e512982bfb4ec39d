"""Benchmark passages are found in documents, also with replaced words, and other texts are not."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tidemark.llm.decontamination import benchmark_overlaps, masks


def test_passages_with_replaced_words(spark):
    r = random.Random(4)
    vocabulary = ["the", "of", "and", "in"] * 40 + ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    text = lambda n: [r.choice(vocabulary) for _ in range(n)]
    items = {i: text(r.choice([8, 15, 30, 60])) for i in range(40)}
    docs, want = {}, {}
    for i in range(600):
        w = text(r.randrange(20, 200))
        if i % 3 == 0:
            k = r.randrange(40)
            passage = list(items[k])
            for _ in range(0 if len(passage) < 15 else len(passage) // 15):
                passage[r.randrange(len(passage))] = "other"
            at = r.choice([0, len(w), r.randrange(len(w))])
            w, want[i] = w[:at] + passage + w[at:], k
        docs[i] = " ".join(w).replace("a", "A") if i % 2 else "\n".join(w)
    docs |= {1000: None, 1001: "", 1002: "the " * 5000}
    tables = (spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, size int"),
              spark.createDataFrame([(i, " ".join(w), "x") for i, w in items.items()] + [(90, None, ""), (91, "too short", "")], "item_id long, text string, tokens string"))
    got = {(q.doc_id, q.item_id): q.n_matching for q in benchmark_overlaps(*tables).collect()}
    assert set(got) == {(i, k) for i, k in want.items()}
    assert all(n >= len(items[k]) - len(items[k]) // 15 for (_, k), n in got.items())
    assert benchmark_overlaps(tables[0], tables[1].limit(0)).collect() == [] == benchmark_overlaps(tables[0].limit(0), tables[1]).collect()


@pytest.mark.parametrize("window, matching", [(15, 12), (10, 7), (8, 8), (6, 1)])
def test_masks_fit_between_any_replaced_words(window, matching):
    for width in range(1, window + 1):
        places = [{at + k for k, c in enumerate(mask) if c == "1"} for mask in masks(width, window, matching) for at in range(width - len(mask) + 1)]
        most = max(n for n in range(width + 1) if (width - n) * window >= width * matching)
        for replaced in combinations(range(width), most):
            assert any(place.isdisjoint(replaced) for place in places), (width, replaced)


def test_every_allowed_replacement_is_found(spark):
    items = {n: [f"w{n}x{k}" for k in range(n)] for n in (1, 2, 4, 5, 7, 10, 15)}
    docs, want = [], set()
    for n, item in items.items():
        for replaced in combinations(range(n), n // 5):
            want.add((len(docs), n, n - len(replaced)))
            docs.append((len(docs), " ".join(["before", *("other" if k in replaced else w for k, w in enumerate(item)), "after"])))
        # one more replaced word is too many
        docs.append((len(docs), " ".join("other" if k <= n // 5 else w for k, w in enumerate(item))))
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == want
