"""Keyword sentiment, signed scores, word sets and the similarity joins."""

from __future__ import annotations

import itertools
import os
import random
from tidemark.operators.sentiment import add_sentiment, alarming, keyword_sentiment

ARTICLE = "id STRING, landed_at TIMESTAMP, headline STRING, summary STRING"


def test_keyword_scores(spark):
    rows = [("neutral", None, "Company reports record quarter", "Shares rose."),
            ("one", None, "Company issues warning", None),
            ("overlap", None, "Revenue misses estimates", ""),
            ("summary", None, None, "A LAWSUIT and an Investigation were announced"),
            ("repeat", None, "recall recall recall", "")]
    got = {r.id: r for r in keyword_sentiment(spark.createDataFrame(rows, ARTICLE)).collect()}
    assert (got["neutral"].hits, got["neutral"].score) == (0, 0.0)
    assert (got["one"].hits, got["one"].score) == (1, -0.4)
    assert (got["overlap"].hits, got["overlap"].score) == (2, -0.75)   # "miss" and "misses"
    assert (got["summary"].hits, got["summary"].score) == (2, -0.75)
    assert got["repeat"].hits == 1


def test_alarm_threshold_is_strict(spark):
    df = spark.createDataFrame([("a", -0.75), ("b", -0.7), ("c", None)], "id STRING, score DOUBLE")
    assert [r.id for r in alarming(df).collect()] == ["a"]


def test_signed_sentiment_and_blank_text(spark):
    rows = [("x", "AAA", "profit warning and lawsuit", ""), ("y", "AAA", "  ", None),
            ("z", "AAA", "steady quarter", "")]
    df = spark.createDataFrame(rows, "id STRING, ticker STRING, headline STRING, summary STRING")
    got = {r.id: r for r in add_sentiment(df).collect()}
    assert got["x"].sentiment_label == "negative" and got["x"].sentiment_score == -0.75
    assert got["y"].sentiment_score is None
    assert got["z"].sentiment_label == "neutral" and got["z"].sentiment_score == 0.0


def _jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else None
