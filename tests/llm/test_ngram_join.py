"""Components of near-equal n-gram sets, compared with a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tidemark.llm.ngram_join import ngram_components


def compared(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_texts(seed: int) -> dict[int, str | None]:
    """Invented texts: chains of small edits, exact copies, and a line that many share."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeéß") for _ in range(r.randrange(1, 5)))
    line = [word() for _ in range(12)]
    texts, k = {}, 10
    for _ in range(14):
        w = [word() for _ in range(r.choice([2, 6, 15, 40, 90, 200]))] + (line if r.random() < 0.5 else [])
        for _ in range(r.randrange(1, 12)):
            k += r.randrange(1, 4)
            texts[k] = r.choice([" ", "\n"]).join(w)
            if r.random() < 0.7:
                w = list(w)
                w[r.randrange(len(w))] = word()
    return texts | {1: None, 2: "", 3: "  \n", 4: "One", 5: "one", 6: "Éa b", 7: "éa b", 8: "x " * 4000}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 60)])
def test_equals_all_pairs(spark, size, percent):
    texts = made_up_texts(size)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id long, text string, n int, grp int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs, size, percent).collect()}
    assert got == compared(texts, size, percent)


def test_empty_table(spark):
    assert ngram_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
