"""Latest warm feature row per ticker, with 5-session momentum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURE_COLUMNS = ["ticker", "date", "close", "volume", "rsi_14", "macd", "atr_14",
                   "vol_ratio_20d", "price_change_5d"]
VALUE_COLUMNS = ["close", "volume", "rsi_14", "macd", "atr_14", "vol_ratio_20d"]


def momentum(close: Column, prior_close: Column) -> Column:
    """(close - prior)/prior, NULL when the prior close is missing or not positive."""
    return F.when(prior_close > 0, (close - prior_close) / prior_close)


def latest_features(price_bars: DataFrame, as_of, lookback: int = 5) -> DataFrame:
    """Newest warm row (rsi_14 not NULL) per ticker on or before ``as_of``.

    ``price_change_5d`` compares the close with the close ``lookback`` warm
    rows earlier.  Only the newest ``lookback + 1`` warm rows per ticker
    matter, so a ``row_number() <= lookback + 1`` filter lets Spark run a
    partial window-group limit before the shuffle: each task sends at most
    six rows per ticker, however long the bar history is.
    """
    newest_first = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    warm = price_bars.filter((F.col("date") <= F.lit(str(as_of)).cast("date"))
                             & F.col("rsi_14").isNotNull())
    tail = (warm.select("ticker", "date", *VALUE_COLUMNS)
            .withColumn("__rn", F.row_number().over(newest_first))
            .filter(F.col("__rn") <= lookback + 1))
    latest = F.max(F.when(F.col("__rn") == 1, F.struct("date", *VALUE_COLUMNS)))
    prior = F.max(F.when(F.col("__rn") == lookback + 1, F.col("close")))
    rows = tail.groupBy("ticker").agg(latest.alias("l"), prior.alias("__prior"))
    return rows.select(
        "ticker", "l.date", *[F.col(f"l.{c}").alias(c) for c in VALUE_COLUMNS],
        momentum(F.col("l.close"), F.col("__prior")).alias("price_change_5d"))


def feature_series(price_bars: DataFrame, lookback: int = 5) -> DataFrame:
    """Every warm row with the momentum that ``latest_features`` gives when run for its date."""
    by_date = Window.partitionBy("ticker").orderBy("date")
    warm = price_bars.filter(F.col("rsi_14").isNotNull())
    return warm.withColumn("price_change_5d", momentum(F.col("close"), F.lag("close", lookback).over(by_date)))
