"""Alerts to sell a position, from a stream of news and a stream of exit reviews.

A review that says EXIT raises an alert if alarming news is among the newest articles about the position.  Either
stream may be ahead of the other, and articles land days after they were published.  So each ticker keeps its
open reviews with the articles that each of them saw, and the articles that later reviews can still see.  An alert
is written as soon as it is known, and a further version of it only where later arrivals change it.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.text import joined_text, keyword_score, phrase_hits
from tidemark.operators import quality
from tidemark.operators.holdings import open_spans
from tidemark.operators.sentiment import ALARM_LEVEL
from tidemark.operators.verdicts import EXIT_TOOL, tool_input
from tidemark.session import checkpoint_dir
from tidemark.sources.landing import stream_table
from tidemark.streaming.ingest import remembered_firsts, run_to_completion

NEWS_READ = 10  # newest articles since the purchase that a review looks at
LANDING_DAYS = 30  # articles that land later after their publication are left out
DAY_MICROS = 86_400_000_000
ARTICLES = "ticker STRING, settled BIGINT, published BIGINT, id STRING, alarming BOOLEAN"
VERSIONS = "ticker STRING, entry_time BIGINT, version INT, response_id STRING, requested_at BIGINT, alarming BIGINT, newest_alarming_at BIGINT"


class _Ticker:
    """Open reviews, articles and alerts of one ticker; times are in microseconds.

    Articles are [-published, id, alarming] and sorted, newest first.
    """

    def __init__(self, saved: str | None):
        memory = json.loads(saved) if saved else {}
        self.articles: list[list] = memory.get("articles", [])
        self.reviews: list[dict] = memory.get("reviews", [])
        self.alerts: dict[str, dict] = memory.get("alerts", {})  # by entry time: version, told, and final once nothing can change it

    def saved(self) -> str:
        return json.dumps(vars(self))

    def add(self, articles: list[list], reviews: list[dict]) -> None:
        known = {a[1] for a in self.articles}
        articles = sorted({a[1]: a for a in articles if a[1] not in known}.values())
        for review in self.reviews:
            seen = articles[bisect_left(articles, [-review["at"]]):][:NEWS_READ]
            review["articles"] = sorted(review["articles"] + seen)[:NEWS_READ]
        self.articles = sorted(self.articles + articles)
        for review in reviews:
            start = bisect_left(self.articles, [-review["at"]])
            self.reviews.append(review | {"articles": self.articles[start:start + NEWS_READ]})

    def changed_alerts(self) -> Iterator[tuple]:
        """New versions of alerts, without a response where later articles took the reason for one away."""
        found: dict[str, list] = {e: a["final"] for e, a in self.alerts.items() if a["final"]}
        for review in self.reviews:
            alarms = [-published for published, _, alarming in review["articles"] if alarming and -published >= review["entry"]]
            if alarms:
                alert = [review["at"], review["id"], len(alarms), max(alarms)]
                found[str(review["entry"])] = min(found.get(str(review["entry"]), alert), alert)
        for entry in sorted(found.keys() | self.alerts.keys()):
            now, alert = found.get(entry), self.alerts.setdefault(entry, {"version": 0, "told": None, "final": None})
            if now != alert["told"]:
                alert["version"] += 1
                alert["told"] = now
                at, response, count, newest = now or [None] * 4
                yield int(entry), alert["version"], response, at, count, newest

    def forget(self, read_until: int) -> None:
        """Drop what no row can need or change once both streams were read up to a time."""
        self.articles = self.articles[:bisect_left(self.articles, [-read_until]) + NEWS_READ]
        settled = lambda at: at + LANDING_DAYS * DAY_MICROS < read_until
        open_until: dict[str, int] = {}
        for review in self.reviews:
            if not settled(review["at"]):
                open_until[str(review["entry"])] = review["at"]
        for entry, alert in self.alerts.items():
            if alert["told"] and settled(alert["told"][0]):
                alert["final"] = alert["told"]
        self.reviews = [r for r in self.reviews if not settled(r["at"]) and not self.alerts.get(str(r["entry"]), {}).get("final")]
        newest = max(map(int, self.alerts), default=0)
        self.alerts = {e: a for e, a in self.alerts.items() if int(e) == newest or e in open_until}


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ticker = _Ticker(state.get[0] if state.exists else None)
    articles, reviews = [], []
    for rows in batches:
        news, asked = rows[rows["published"].notna()], rows[rows["entry"].notna()]
        articles += [[-int(p), i, bool(a)] for p, i, a in zip(news["published"], news["id"], news["alarming"])]
        reviews += [{"at": int(t), "id": i, "entry": int(e)} for t, i, e in zip(asked["requested"], asked["id"], asked["entry"])]
    ticker.add(articles, reviews)
    versions = [(*key, *v) for v in ticker.changed_alerts()]
    ticker.forget(state.getCurrentWatermarkMs() * 1000)
    state.update((ticker.saved(),))
    columns = [c.split()[0] for c in VERSIONS.split(", ")]
    if versions:
        yield pd.DataFrame(versions, columns=columns).astype({c: "Int64" for c in ("requested_at", "alarming", "newest_alarming_at")})


def exit_alerts(spark: SparkSession, news_dir: str, responses_dir: str, positions: DataFrame, orders: DataFrame, work_dir: str,
                news_files: int = 60, article_files: int = 2000, response_files: int = 60) -> DataFrame:
    """Read both landing folders to their end; return one alert per position (see ``current_alerts``).

    ``news_dir`` and ``responses_dir`` get files in the order of landed_at and requested_at.  ``work_dir`` holds the articles,
    the alerts and the progress: a further run with it goes on where the last one ended and tells nothing twice.
    ``news_files``, ``article_files`` and ``response_files`` bound what one batch reads; the result does not depend on them.
    """
    checkpoint_dir(spark)
    spans = open_spans(positions, orders).withColumnRenamed("ticker", "symbol").checkpoint()  # else worked out again for every batch

    landed = quality.expect(stream_table(spark, news_dir, "news_landing", max_files_per_trigger=news_files), quality.NEWS_RULES)
    read = landed.select("id", "ticker", "published_at", "headline", "summary", "landed_at", F.lit(0).cast("long").alias("settled"))  # without full texts
    firsts = remembered_firsts(read, "id", LANDING_DAYS, read_until="settled")
    score = keyword_score(phrase_hits(F.lower(joined_text(F.col("headline"), F.col("summary")))))
    articles = (firsts.where(F.col("landed_at") <= F.col("published_at") + F.expr(f"interval {LANDING_DAYS} days"))
                .join(spans.select("symbol").distinct(), F.col("ticker") == F.col("symbol"), "left_semi")
                .select("ticker", "settled", F.unix_micros("published_at").alias("published"), "id", (score < ALARM_LEVEL).alias("alarming")))
    run_to_completion(articles, f"{work_dir}/articles", f"{work_dir}/progress/articles")

    news = (spark.readStream.schema(ARTICLES).option("maxFilesPerTrigger", article_files).parquet(f"{work_dir}/articles")
            .select("ticker", F.timestamp_millis("settled").alias("read_at"), "published", "id", "alarming",
                    F.lit(None).cast("long").alias("requested"), F.lit(None).cast("long").alias("entry")).withWatermark("read_at", "0 seconds"))
    # other responses stay in the stream: they show how far it was read
    exits = (F.col("review_kind") == "exit") & (tool_input(F.col("response_json"), F.col("http_status"), EXIT_TOOL)["verdict"] == "EXIT")
    asked = (stream_table(spark, responses_dir, "model_responses", max_files_per_trigger=response_files)
             .select("ticker", "requested_at", "response_id", exits.alias("exits")).withWatermark("requested_at", "1 hour"))
    held = (F.col("exits") & (F.col("ticker") == F.col("symbol")) & (F.col("requested_at") >= F.col("since"))
            & (F.col("until").isNull() | (F.col("requested_at") < F.col("until"))))
    reviews = asked.join(spans, held, "left").select(
        "ticker", F.col("requested_at").alias("read_at"), F.lit(None).cast("long").alias("published"), F.col("response_id").alias("id"),
        F.lit(None).cast("boolean").alias("alarming"), F.unix_micros("requested_at").alias("requested"), F.unix_micros("entry_time").alias("entry"))
    versions = news.union(reviews).groupBy("ticker").applyInPandasWithState(_follow, VERSIONS, "memory STRING", "append", GroupStateTimeout.NoTimeout)
    run_to_completion(versions, f"{work_dir}/alerts", f"{work_dir}/progress/alerts")
    return current_alerts(spark.read.schema(VERSIONS).parquet(f"{work_dir}/alerts"))


def current_alerts(versions: DataFrame) -> DataFrame:
    """The newest version of each position's alert: the earliest EXIT review with alarming news, and how much of it there was.

    Columns: ticker, entry_time, response_id, requested_at, alarming, newest_alarming_at.
    """
    columns = ["response_id", "requested_at", "alarming", "newest_alarming_at"]
    newest = versions.groupBy("ticker", "entry_time").agg(F.max_by(F.struct(*columns), "version").alias("a")).where("a.response_id is not null")
    return newest.select("ticker", "entry_time", "a.*").withColumns({c: F.timestamp_micros(c) for c in ("entry_time", "requested_at", "newest_alarming_at")})
