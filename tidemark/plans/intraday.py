"""Minute bars from quotes, with the indicators that the daily bars have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.broker import mid_price
from tidemark.operators.long_series import long_series_indicators
from tidemark.plans.common import Tables
from tidemark.session import checkpoint_dir

MINUTE_BARS_SQL = """
WITH mids AS (
  SELECT symbol AS ticker, date_trunc('minute', quoted_at) AS minute, quoted_at, received_at,
         CASE WHEN coalesce(ask_price, 0) <> 0 AND coalesce(bid_price, 0) <> 0 THEN (ask_price + bid_price) / 2
              WHEN coalesce(ask_price, 0) <> 0 THEN ask_price ELSE coalesce(bid_price, 0) END AS mid
  FROM quote_ticks WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL)
SELECT ticker, minute, first(mid ORDER BY quoted_at, received_at NULLS FIRST, mid) AS open, max(mid) AS high, min(mid) AS low,
       last(mid ORDER BY quoted_at, received_at NULLS FIRST, mid) AS close
FROM mids WHERE mid > 0 GROUP BY ticker, minute
"""


def minute_bars(quotes: DataFrame) -> DataFrame:
    """(ticker, minute, open, high, low, close) of the mid prices above 0; minutes without a quote have no bar."""
    order = F.struct("quoted_at", "received_at", "mid")
    mids = quotes.where("symbol is not null and quoted_at is not null").select(
        F.col("symbol").alias("ticker"), F.date_trunc("minute", "quoted_at").alias("minute"), "quoted_at", "received_at",
        mid_price(F.col("ask_price"), F.col("bid_price")).alias("mid")).where("mid > 0")
    return mids.groupBy("ticker", "minute").agg(F.min(order)["mid"].alias("open"), F.max("mid").alias("high"), F.min("mid").alias("low"),
                                                F.max(order)["mid"].alias("close"))


def minute_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RSI, MACD and ATR over the minute bars of every ticker."""
    checkpoint_dir(spark)
    bars = minute_bars(Tables(spark, tables_dir).quote_ticks).checkpoint()  # read several times, and far fewer than quotes
    return long_series_indicators(bars, "minute")
