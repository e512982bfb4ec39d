"""Language prediction: held-out accuracy on documents and defined results for odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.llm.language import LanguageModel, held_out, predict_language, train


def test_held_out_accuracy_and_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))), rows_per_language=100)
    assert model.families["romance"] == ["es", "fr"] and ("germanic", "romance") in model.machines
    # texts of a few words can belong to any language
    unseen = docs.where(held_out(F.col("doc_id")) & (F.length("text") > 60))
    checked = predict_language(unseen, model).join(unseen.select("doc_id", "lang"), "doc_id").where("lang is not null").toPandas()
    assert len(checked) > 100 and (checked.lang_pred == checked.lang).mean() > 0.97
    assert checked.score.between(0, 1).all()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !!"), (4, "x" * 100_000)], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(odd, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4][0] in ("de", "en", "es", "fr")


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = train(empty)
    assert model.families == {} and predict_language(empty, model).collect() == []
    rows = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [tuple(r) for r in predict_language(rows, LanguageModel({}, {})).collect()] == [(1, "und", 0.0)]


def test_a_language_with_one_much_copied_text_is_learned(spark):
    german = [("der zug fährt heute nicht und die schule bleibt geschlossen " + str(i), "de") for i in range(40)]
    english = [("the train does not run today and the school stays closed " + str(i), "en") for i in range(40)]
    rows = spark.createDataFrame(german[:1] * 20_000 + german + english, "text string, lang string")
    model = train(rows, rows_per_language=50)
    assert model.families == {"germanic": ["de", "en"]}
    asked = spark.createDataFrame([(1, "heute bleibt die schule geschlossen"), (2, "today the school stays closed")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in predict_language(asked, model).collect()} == {1: "de", 2: "en"}
