"""Every stage on made-up documents with a case for it."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    r = random.Random(6)
    vocabulary = ["".join(r.choice("abcdefghij") for _ in range(r.randrange(2, 9))) for _ in range(900)]
    prose = lambda n: [r.choice(vocabulary) for _ in range(n)]
    texts = {i: " ".join(prose(100)) for i in range(200)}
    passage = prose(30)
    texts[300] = texts[7].replace(texts[7].split()[50], "changed")
    texts[301] = texts[8]
    texts[302] = " ".join(prose(40) + passage + prose(40))
    texts[303] = " ".join(prose(60) + ["97.51.17.173"] + prose(20))  # an address made up for the test
    texts |= {304: "short", 305: None, 306: "same words again " * 50}
    rows = [(i, t, "en", "src0" if i % 2 else "src1", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(passage)), (2, vocabulary[0]), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns
        kept.append({q.doc_id: q.text for q in docs.collect()})
    assert set(kept[0]) == set(texts) - {304, 305, 306}
    assert set(kept[1]) == set(kept[0]) - {300, 301}
    assert set(kept[2]) == set(kept[1]) - {302}
    assert set(kept[3]) == set(kept[2]) and "97.51.17.173" not in kept[3][303]
    assert {i: t for i, t in kept[3].items() if i != 303} == {i: texts[i] for i in kept[3] if i != 303}
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {q.doc_id for q in final} <= set(kept[3]) and len(final) > 50 and all(q.copies >= 1 for q in final)
