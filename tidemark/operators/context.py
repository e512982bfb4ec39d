"""Morning context: the day's universe with latest features and 48-hour news sentiment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def universe(directory: DataFrame, candidates: DataFrame) -> DataFrame:
    """Tickers followed today with their tier.

    Watchlist (``tier1``) entries of the directory always win; otherwise the
    smallest tier name among the ticker's candidate rows.  Names sort as
    tier1 < tier2 < tier3, so one grouped ``min`` applies the precedence.
    """
    watch = (directory.filter(F.col("universe_tier") == "tier1")
             .filter(F.col("ticker").isNotNull())
             .select(F.upper(F.trim("ticker")).alias("ticker"), F.lit("tier1").alias("tier")))
    cands = candidates.select("ticker", "tier")
    return watch.unionByName(cands).groupBy("ticker").agg(F.min("tier").alias("tier"))


def tier_counts(univ: DataFrame) -> DataFrame:
    return univ.groupBy("tier").count()


def news_window(news: DataFrame, as_of: dt.date, days: int = 2) -> DataFrame:
    """Per ticker: mean non-null sentiment and article count from midnight of
    ``as_of - days`` to the end of ``as_of``."""
    start = (as_of - dt.timedelta(days=days)).isoformat()
    end = f"{as_of.isoformat()} 23:59:59.999999"
    recent = news.filter((F.col("published_at") >= F.lit(start).cast("timestamp"))
                         & (F.col("published_at") <= F.lit(end).cast("timestamp")))
    return recent.groupBy("ticker").agg(F.avg("sentiment_score").alias("avg_sentiment_48h"),
                                        F.count(F.lit(1)).alias("news_count_48h"))


def build_context(features: DataFrame, news: DataFrame, univ: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per universe ticker that has a latest feature row.

    Universe and per-ticker news aggregates are both one row per ticker, so
    every join here is between per-ticker tables; no raw news row is joined.
    """
    window = news_window(news.join(univ.select("ticker"), "ticker", "left_semi"), as_of)
    return (features.join(univ, "ticker")
            .join(window, "ticker", "left")
            .select("ticker", F.col("date").alias("bar_date"), "close", "volume", "rsi_14",
                    "macd", "atr_14", "vol_ratio_20d", "price_change_5d",
                    F.coalesce("avg_sentiment_48h", F.lit(0.0)).alias("avg_sentiment_48h"),
                    F.coalesce("news_count_48h", F.lit(0)).cast("bigint").alias("news_count_48h"),
                    "tier"))
