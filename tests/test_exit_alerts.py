"""Streamed exit alerts equal a plain look at each review, whatever the batches, stops and the stream that is ahead.

Orders, positions, news and reviews are made up for the test.
"""

from __future__ import annotations

import itertools
import random

import pytest

from test_landing_streams import write_files
from test_monitor_runs import MINUTE, NEGATIVE, as_tables, made_up_history, plain_holdings
from tidemark import schemas
from tidemark.streaming import exit_alerts as module
from tidemark.streaming.exit_alerts import VERSIONS, exit_alerts


def history_with_repeats(seed: int) -> dict[str, list[dict]]:
    history, draw = made_up_history(seed), random.Random(seed)
    news = history["news_landing"]
    for article in draw.sample(news, 30):
        news.append(article | {"landed_at": article["landed_at"] + draw.randint(1, 2000) * MINUTE, "headline": "fraud scandal", "ticker": "AAA"})
    news += [{**news[0], "id": None}, {**news[1], "id": "no time", "published_at": None}]
    return history


def plain_alerts(t: dict[str, list[dict]]) -> list[tuple]:
    first: dict = {}
    for n in sorted(t["news_landing"], key=lambda n: n["landed_at"]):
        if n["id"]:
            first.setdefault(n["id"], n)
    alerts: dict = {}
    for review in sorted(t["model_responses"], key=lambda r: (r["requested_at"], r["response_id"])):
        at = review["requested_at"]
        for ticker, position, stop, entry in plain_holdings(t, at):
            if ticker != review["ticker"] or '"EXIT"' not in review["response_json"] or not entry or stop and (number_or_0(position) <= stop):
                continue
            articles = sorted((n for n in first.values() if n["ticker"] == ticker and n["published_at"] and entry <= n["published_at"] <= at), key=lambda n: n["id"])
            articles = sorted(articles, key=lambda n: n["published_at"], reverse=True)[:10]
            alarming = [n["published_at"] for n in articles if dict(NEGATIVE)[n["headline"]]]
            if alarming:
                alerts.setdefault((ticker, entry), (ticker, entry, review["response_id"], at, len(alarming), max(alarming)))
    return sorted(alerts.values())


def number_or_0(position: dict) -> float:
    return float(position["current_price"]) if position["current_price"].isdigit() else 0.0


def by_day(history, name, time):
    fields = schemas.struct(schemas.LANDED[name]).fieldNames()
    rows = sorted(history[name], key=lambda r: r[time])
    return [[tuple(r.get(f) for f in fields) for r in day] for _, day in itertools.groupby(rows, key=lambda r: r[time].date())]


@pytest.mark.parametrize("seed, news_files, article_files, response_files, stop", [(1, 1, 1, 9, 0), (2, 9, 99, 1, 0), (3, 2, 3, 1, 2)])
def test_equals_a_plain_look_at_each_review(spark, tmp_path, seed, news_files, article_files, response_files, stop):
    history = history_with_repeats(seed)
    tables = as_tables(spark, history)
    news, responses = by_day(history, "news_landing", "landed_at"), by_day(history, "model_responses", "requested_at")
    run = lambda: exit_alerts(spark, f"{tmp_path}/news", f"{tmp_path}/responses", tables.broker_positions, tables.broker_orders, f"{tmp_path}/work",
                              news_files, article_files, response_files)
    if stop:  # reviews are read to their end before most of the news has landed
        write_files(spark, news[:stop], f"{tmp_path}/news", schemas.NEWS_LANDING)
        write_files(spark, responses, f"{tmp_path}/responses", schemas.MODEL_RESPONSES)
        run()
        write_files(spark, news[stop:], f"{tmp_path}/news", schemas.NEWS_LANDING, first=stop)
    else:
        write_files(spark, news, f"{tmp_path}/news", schemas.NEWS_LANDING)
        write_files(spark, responses, f"{tmp_path}/responses", schemas.MODEL_RESPONSES)
    expected = plain_alerts(history)
    assert expected and sorted(map(tuple, run().collect())) == expected
    versions = spark.read.schema(VERSIONS).parquet(f"{tmp_path}/work/alerts")
    told = versions.count()
    assert told == versions.select("ticker", "entry_time", "version").distinct().count()
    assert sorted(map(tuple, run().collect())) == expected and versions.count() == told  # nothing new, nothing told again


def test_full_texts_are_not_carried_through_the_memory_of_ids(spark, tmp_path, monkeypatch):
    class Seen(Exception):
        pass

    def look(stream, *_, **__):
        raise Seen(*stream.columns)

    tables = as_tables(spark, made_up_history(1))
    monkeypatch.setattr(module, "remembered_firsts", look)
    (tmp_path / "news").mkdir()
    with pytest.raises(Seen) as seen:
        exit_alerts(spark, f"{tmp_path}/news", f"{tmp_path}/responses", tables.broker_positions, tables.broker_orders, f"{tmp_path}/work")
    assert {"headline", "summary"} <= set(seen.value.args) and not {"full_text", "source", "raw_json"} & set(seen.value.args)
