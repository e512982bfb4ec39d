"""Secrets found by patterns and by the tagger.  All secrets in here are made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tidemark.llm.secret_spans import learn_tagger, pattern_spans, secret_spans
from tidemark.llm.secret_tagger import _marginals, best_tags, planted

SCHEMA = "doc_id long, text string, spans int"
PROSE = ("the river ran past the old mill and nobody could say how long it had stood there . "
         "Der Zug nach Norden fährt heute später ; in the year 1987 they sold 4,200 of them for $ 12.50 each .").split(" ")


def prose(draw: random.Random) -> str:
    return " ".join(draw.choices(PROSE, k=40))


@pytest.fixture(scope="module")
def tagger(spark):
    draw = random.Random(1)
    return learn_tagger(spark.createDataFrame([(i, prose(draw), 0) for i in range(400)] + [(None, None, 0), (1, "", 0)], SCHEMA))


def test_best_tags_equal_all_paths():
    draw = np.random.default_rng(2)
    for n in range(2, 8):
        scores, steps = draw.normal(size=(n, 3)).astype(np.float32), draw.normal(size=(3, 3)).astype(np.float32)
        scores[-1] = [0, -1e6, -1e6]
        worth = lambda path: sum(scores[t, tag] + steps[before, tag] for t, (before, tag) in enumerate(zip((0, *path), path)))
        assert tuple(best_tags(scores, steps)) == max(itertools.product(range(3), repeat=n), key=worth)


def test_best_tags_of_long_chains():
    draw = np.random.default_rng(3)
    scores, steps = draw.normal(size=(2000, 3)).astype(np.float32), draw.normal(size=(3, 3)).astype(np.float32)
    scores[-1] = [0, -1e6, -1e6]
    reach, back = np.array([0, -1e6, -1e6]), []
    for row in scores:
        back.append((reach[:, None] + steps).argmax(axis=0))
        reach = (reach[:, None] + steps).max(axis=0) + row
    tag, tags = reach.argmax(), []
    for step in reversed(back):
        tags.append(tag)
        tag = step[tag]
    assert (best_tags(scores, steps) == tags[::-1]).all()


def test_chances_equal_all_paths():
    draw = np.random.default_rng(4)
    scores, steps = draw.normal(size=(4, 1, 3)), draw.normal(size=(3, 3))
    chance, moves, total = np.zeros((4, 3)), np.zeros((3, 3)), 0
    for path in itertools.product(range(3), repeat=4):
        p = np.exp(sum(scores[t, 0, tag] for t, tag in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:])))
        total += p
        chance[range(4), path] += p
        np.add.at(moves, (path[:-1], path[1:]), p)
    got = _marginals(scores, steps)
    assert np.allclose(got[0][:, 0], chance / total) and np.allclose(got[1], moves / total)


def test_patterns():
    key, digits = "AKIA" + "QWERTZUIOPAS", "0123456789abcdef" * 2
    cases = {
        f"é Password = '{digits}' x": [(2, 46, "assign"), (14, 46, "hex")],
        "API_KEY:abcdefgh apikey : short passwd\t= longenough": [(0, 16, "assign")],
        "token token=secret=abcd": [(6, 23, "assign")],
        "secret: token: abcdefgh12": [],  # the first match takes "token" as its value and is too short
        f"{key} {key[:-1]} x{key}": [(0, 16, "access"), (34, 50, "access")],
        f"{digits[:-1]} {digits}0 {digits.upper()}": [(32, 65, "hex")],
    }
    for text, spans in cases.items():
        assert pattern_spans(text) == spans, text


def test_tagger_on_held_out_texts(tagger):
    draw = random.Random(5)
    examples = planted([prose(draw) for _ in range(400)], seed=6)
    found = tagger.spans([text for text, _ in examples])
    hits = sum(len(set(a) & set(b)) for a, (_, b) in zip(found, examples))
    assert hits >= 0.9 * sum(len(spans) for _, spans in examples) and hits >= 0.9 * sum(map(len, found))
    clean = [prose(draw) for _ in range(300)]
    assert sum(map(len, tagger.spans(clean))) == 0


def test_all_rows_are_answered(spark, tagger):
    key = "ghp_" + "a8Kd03LsQ7" * 3 + "x9Qw2Z"
    rows = [(1, None, 0), (2, "", 0), (3, " \n ", 0), (None, f"use {key} here", 0), (5, f"token = {key}", 0), (5, f"token = {key}", 0),
            (6, "word " * 300_000 + f"\nAuthorization: Bearer {key}\n", 0), (7, "x" * 1_500_000, 0), (8, "= " * 5000, 0)]
    got = secret_spans(spark.createDataFrame(rows, SCHEMA), tagger).collect()
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in got}
    assert len(got) == len(rows) and all(spans[i] == [] for i in (1, 2, 3, 7, 8))
    assert spans[None] == [("tagged", 4, 44)] and spans[5] == [("assign", 0, 48)] and spans[6] == [("tagged", 1_500_023, 1_500_063)]
    assert secret_spans(spark.createDataFrame([], SCHEMA), learn_tagger(spark.createDataFrame([], SCHEMA))).collect() == []
