"""Source budgets worked out by hand, and selections that meet them."""

from __future__ import annotations

import pytest

from tidemark.llm.mixing import mix_sources, source_budgets

SCHEMA = "doc_id long, text string, lang string, source string, epochs int, copies string"


def test_shortage_goes_to_siblings_first(spark):
    sizes = spark.createDataFrame([("web", "en", "a", 10), ("web", "en", "b", 1000), ("web", "de", "a", 1000), ("books", "en", "c", 50)],
                                  "domain_key string, lang_key string, source_key string, n_tokens long")
    weights = {("web",): 1.0, ("books",): 1.0, ("web", "en"): 3.0}
    got = {tuple(r)[:3]: r.budget for r in source_budgets(sizes, weights, 400, 2).collect()}
    # books can give 100 of its 200; web gets 300: en 225 and de 75; source a of en gives only 20
    assert got == {("books", "en", "c"): pytest.approx(100), ("web", "de", "a"): pytest.approx(75), ("web", "en", "a"): pytest.approx(20),
                   ("web", "en", "b"): pytest.approx(205)}
    everything = source_budgets(sizes, weights, 10**6, 2)
    assert all(r.budget == pytest.approx(2 * r.n_tokens) for r in everything.collect())
    assert {r.source_key for r in source_budgets(sizes, {("web",): 0.0}, 60, 2).where("budget > 0").collect()} == {"c"}


def test_selection_meets_budgets(spark):
    rows = [(i, "w " * (1 + i % 9), ["en", "de", None][i % 3], "big" if i % 4 else "small", 7, "clash") for i in range(3000)]
    rows += [(5000, None, "en", "big", 1, ""), (5001, " ", "en", "big", 1, ""), (5002, "w " * 50_000, "fr", None, 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = {("x",): 3.0, ("other",): 1.0}
    chosen = mix_sources(docs, weights, share=0.3, max_epochs=3, seed=5, domains={"small": "x"})
    assert chosen.columns == ["doc_id", "text", "lang", "source", "epochs", "domain", "n_tokens", "copies"]
    got = {r.doc_id: r for r in chosen.collect()}
    total = sum(1 + i % 9 for i in range(3000)) + 50_000
    small = sum(r.n_tokens * r.copies for r in got.values() if r.domain == "x")
    # the small source runs out after three epochs, whatever its weight
    assert small == 3 * sum(1 + i % 9 for i in range(0, 3000, 4)) and all(r.copies == 3 for r in got.values() if r.domain == "x")
    big = sum(r.n_tokens * r.copies for r in got.values() if r.source == "big")
    rest = 0.3 * total - small
    assert rest / 3 * 2 - 20 <= big and not {5000, 5001} & set(got)
    again = {r.doc_id: r.copies for r in mix_sources(docs.repartition(7), weights, 0.3, 3, 5, {"small": "x"}).collect()}
    assert again == {i: r.copies for i, r in got.items()}
    assert mix_sources(docs.limit(0), weights).collect() == []


def test_everything_is_used_in_full(spark):
    # 49 * (n / 49) is a hair below n for the tokens of 116 such documents
    for sizes, weights in (((7, 11, 13), (0.6, 0.3, 0.1)), ((59, 83, 97), (0.6, 0.3, 0.1)), ((116, 1, 1), (49.0, 1.0, 1.0))):
        rows = [(1000 * k + i, "w " * (1 + i % 7), "en", "abc"[k], 0, "") for k, n in enumerate(sizes) for i in range(n)]
        got = mix_sources(spark.createDataFrame(rows, SCHEMA), {(s,): w for s, w in zip("abc", weights)}, share=1, max_epochs=1,
                          domains={s: s for s in "abc"}).collect()
        assert {r.doc_id: r.copies for r in got} == {r[0]: 1 for r in rows}, sizes
