"""Spelling variants equal a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm.spellings import near_words, one_letter_apart, spelling_variants


def both_directions(words: list[str], searches: list[str]) -> list[tuple[int, int]]:
    times = len(searches)
    longer = np.repeat([-1, 0, 1], times)
    return sorted((i % times, j) for end in (False, True) for i, j in one_letter_apart(words, searches * 3, longer, end))


def apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def some_words(count: int, letters: str, sizes: tuple[int, int], seed: int) -> list[str]:
    draw = random.Random(seed)
    return sorted({"".join(draw.choices(letters, k=draw.randint(*sizes))) for _ in range(count)})


@pytest.mark.parametrize("letters, sizes", [("ab", (2, 9)), ("abcé", (5, 7)), ("a", (2, 12))])
def test_both_directions_find_each_pair_once(letters, sizes):
    words = some_words(300, letters, sizes, 1)
    searches = words + ["zzzzz", "az" * 4]
    assert both_directions(words, searches) == [(i, j) for i, a in enumerate(searches) for j, b in enumerate(words) if apart(a, b)]


def test_long_runs_of_one_letter():
    words = ["x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499]
    assert both_directions(words, words) == [(0, 1), (0, 2), (1, 0), (2, 0)]


def test_near_words_across_tasks(spark):
    words = some_words(700, "abcd", (5, 8), 2)
    got = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")).collect()
    assert sorted(map(tuple, got)) == sorted((a, b, j) for a in words for j, b in enumerate(words) if apart(a, b))


def plain_variants(texts, ratio=2.0):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in runs.items() if len(w) >= 5 and c >= 3}
    near = {w: sorted((v for v in n if apart(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= ratio * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w], 0)) for w in n)


def test_forms_and_roots_over_texts(spark):
    draw = random.Random(3)
    texts = [None, "", "€ Straße STRASSE straße; straßE-straße", "Àbcde àbcde " * 3, "x" * 300_000 + " " + "word, " * 9]
    pool = some_words(60, "abc", (4, 6), 4)
    texts += [" ".join(draw.choices(pool, [2.0 ** -(i % 9) for i in range(len(pool))], k=60)).title() for _ in range(40)]
    # a chain: each spelling is twice as frequent as the one before it
    texts += [" ".join(w for i in range(7) for w in ["lanter" + "n" * i] * (3 * 2 ** i))]
    got = spelling_variants(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(4)).collect()
    rows = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got)
    assert rows == plain_variants(texts)
    assert {r.root for r in got if r.word.startswith("lanter")} == {"lanternnnnnn"}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([("a b c",), (None,)], "text string")).collect() == []
