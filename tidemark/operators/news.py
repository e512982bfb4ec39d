"""News lookups: recent articles per ticker before a moment, and per decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_recent_news(news: DataFrame, at: str, k: int = 10, hours: int = 48) -> DataFrame:
    """Up to ``k`` newest articles per ticker published in [at - hours, at].

    ``row_number() <= k`` lets Spark keep only ``k`` rows per ticker in each
    task before the shuffle, so a ticker with a tenth of all news costs no
    more than any other.
    """
    t = F.lit(at).cast("timestamp")
    recent = news.filter((F.col("published_at") >= t - F.expr(f"INTERVAL {hours} HOURS"))
                         & (F.col("published_at") <= t))
    w = Window.partitionBy("ticker").orderBy(F.col("published_at").desc(), F.col("id"))
    return (recent.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("ticker", F.col("rank").cast("int").alias("rank"), "id", "published_at",
                    "headline", "sentiment_score"))


def news_before(events: DataFrame, news: DataFrame, event_id: str, time_col: Column,
                hours: int = 48, k: int = 10) -> DataFrame:
    """Per event (column ``event_id`` of ``events``, plus ``ticker``): up to ``k`` newest
    articles of its ticker published in the ``hours`` before the event time.  The
    event's id is returned as ``event_id`` next to the article columns.

    The window spans at most ``hours/24 + 1`` calendar days, so each event
    is expanded to those days and joined to news on (ticker, day): an
    equi-join whose output is bounded by the window, not by the ticker's
    whole history.
    """
    ev = (events.select(F.col(event_id).alias("event_id"), "ticker", time_col.alias("__t"))
          .withColumn("__day", F.explode(F.sequence(F.to_date(F.col("__t") - F.expr(f"INTERVAL {hours} HOURS")),
                                                    F.to_date("__t")))))
    nd = news.withColumn("__day", F.to_date("published_at"))
    joined = (ev.join(nd, ["ticker", "__day"])
              .filter((F.col("published_at") <= F.col("__t"))
                      & (F.col("published_at") >= F.col("__t") - F.expr(f"INTERVAL {hours} HOURS"))))
    w = Window.partitionBy("event_id").orderBy(F.col("published_at").desc(), F.col("id"))
    return (joined.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .drop("__day", "__t"))
