"""The learned sentiment scorer separates labelled texts it has not seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.operators.learned_sentiment import ModelScorer, train_sentiment_model
from tidemark.operators.sentiment import add_sentiment


def test_held_out_accuracy(spark):
    # headlines below are made up for the test
    rng = random.Random(11)
    filler = ["company", "shares", "quarter", "update", "market", "report", "investors", "today"]
    good = ["surges", "record", "beats", "upgrade", "rally"]
    bad = ["plunges", "lawsuit", "misses", "downgrade", "slump"]
    rows = []
    for i in range(600):
        label = rng.choice(["positive", "negative"])
        cue = rng.sample(good if label == "positive" else bad, 2)
        words = rng.sample(filler, 4) + cue
        rng.shuffle(words)
        rows.append((f"a{i}", " ".join(words), "", label))
    df = spark.createDataFrame(rows, "id STRING, headline STRING, summary STRING, label STRING")
    train, test = df.filter(F.col("id") < "a4"), df.filter(F.col("id") >= "a4")
    model = train_sentiment_model(train, features=1 << 12)
    scored = add_sentiment(test.drop("label"), ModelScorer(model)).join(test.select("id", "label"), "id")
    acc = scored.select(F.avg((F.col("sentiment_label") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.9
    signs = scored.select(F.min(F.when(F.col("sentiment_label") == "negative", F.col("sentiment_score"))),
                          F.max(F.when(F.col("sentiment_label") == "negative", F.col("sentiment_score")))).first()
    assert signs[1] < 0
