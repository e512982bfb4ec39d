"""Vendor payload normalizers (payloads below are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.sources.vendor import (analyst_rating, enrich_analyst, normalize_bars,
                                     normalize_earnings, normalize_news)


def test_normalize_news(spark):
    article = {"id": "abc", "publisher": {"name": "Wire", "homepage_url": "u"}, "title": "Title",
               "published_utc": "2024-01-02T10:00:00Z", "article_url": "x",
               "tickers": ["AAA", "BBB"], "description": "", "keywords": []}
    df = spark.createDataFrame([(json.dumps(article),), ("{truncated",)], "raw_json STRING")
    got = {r.id: r for r in normalize_news(df).collect()}
    assert set(got) == {"abc_AAA", "abc_BBB"}
    assert got["abc_AAA"].summary == "Title" and got["abc_AAA"].source == "Wire"
    assert got["abc_BBB"].published_at == dt.datetime(2024, 1, 2, 10)


def test_normalize_bars(spark):
    ok = {"ticker": "AAA", "status": "DELAYED",
          "results": [{"t": 1704153600000, "o": 1.0, "h": 2.0, "l": 0.5, "c": 1.5, "v": 100.0}]}
    bad = {"ticker": "BBB", "status": "ERROR", "results": [{"t": 1704153600000, "c": 1.0}]}
    empty = {"ticker": "CCC", "status": "OK", "results": []}
    df = spark.createDataFrame([(json.dumps(x),) for x in (ok, bad, empty)], "payload STRING")
    rows = normalize_bars(df).collect()
    assert [(r.ticker, r.date, r.close, r.volume) for r in rows] == [("AAA", dt.date(2024, 1, 2), 1.5, 100)]


def test_earnings_and_ratings(spark):
    items = [{"date": f"2024-{m:02d}-15", "epsActual": 1.0, "epsEstimated": 0.9} for m in range(1, 11)]
    earnings = normalize_earnings(spark.createDataFrame([("AAA", json.dumps(items))],
                                                        "ticker STRING, payload STRING"))
    assert [r.period for r in earnings.orderBy("period").collect()] == [f"2024-{m:02d}" for m in range(1, 11)]
    ratings = spark.createDataFrame([("AAA", json.dumps({"strongBuy": 2, "buy": 3, "hold": 4, "sell": 1,
                                                          "strongSell": 0, "targetPrice": 12.5}))],
                                    "ticker STRING, payload STRING")
    out = enrich_analyst(earnings, ratings).select("analyst_rating", "analyst_target_price").distinct().collect()
    assert [tuple(r) for r in out] == [("BUY", 12.5)]
    df = spark.createDataFrame([(1, 0, 5, 5, 0), (0, 0, 0, 0, 0), (None, None, 1, None, None), (0, 0, 1, 3, 0)],
                               "b INT, sb INT, h INT, s INT, ss INT")
    got = [r.x for r in df.select(analyst_rating(F.col("b"), F.col("sb"), F.col("h"), F.col("s"),
                                                 F.col("ss")).alias("x")).collect()]
    assert got == ["HOLD", None, "HOLD", "SELL"]
