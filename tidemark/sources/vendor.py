"""Vendor payloads (JSON text) to landed rows.

The fetch jobs store raw responses; these normalizers flatten them with
``from_json`` and array functions, so a night's payloads are flattened in
parallel instead of in a driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import parse_timestamp

NEWS_PAYLOAD = (
    "id STRING, publisher STRUCT<name: STRING, homepage_url: STRING>, title STRING, "
    "published_utc STRING, article_url STRING, tickers ARRAY<STRING>, description STRING, "
    "keywords ARRAY<STRING>"
)
BARS_PAYLOAD = (
    "ticker STRING, status STRING, results ARRAY<STRUCT<t: BIGINT, o: DOUBLE, h: DOUBLE, "
    "l: DOUBLE, c: DOUBLE, v: DOUBLE>>"
)
EARNINGS_PAYLOAD = (
    "ARRAY<STRUCT<date: STRING, epsActual: DOUBLE, epsEstimated: DOUBLE, "
    "revenueActual: DOUBLE, revenueEstimated: DOUBLE>>"
)
RATINGS_PAYLOAD = (
    "STRUCT<strongBuy: BIGINT, buy: BIGINT, hold: BIGINT, sell: BIGINT, strongSell: BIGINT, "
    "targetPrice: DOUBLE>"
)
# Aggregate statuses that carry usable bars.
USABLE_BAR_STATUS = ("OK", "DELAYED")


def normalize_news(payloads: DataFrame, json_col: str = "raw_json") -> DataFrame:
    """One news row per article and mentioned ticker.

    id = <article id>_<ticker>; summary = description, or the title when the
    description is missing or empty; source = publisher name; the payload is
    kept as ``raw_json``.
    """
    p = F.from_json(F.col(json_col), NEWS_PAYLOAD)
    rows = payloads.select(p.alias("p"), F.col(json_col).alias("raw_json"))
    return (rows.select("p", "raw_json", F.explode_outer("p.tickers").alias("ticker"))
            .filter(F.col("p.id").isNotNull())
            .select(F.concat_ws("_", F.col("p.id"), F.col("ticker")).alias("id"), "ticker",
                    parse_timestamp(F.col("p.published_utc")).alias("published_at"),
                    F.col("p.title").alias("headline"),
                    F.coalesce(F.nullif(F.col("p.description"), F.lit("")), F.col("p.title"))
                    .alias("summary"),
                    F.lit(None).cast("string").alias("full_text"),
                    F.col("p.publisher.name").alias("source"), "raw_json"))


def normalize_bars(payloads: DataFrame, json_col: str = "payload") -> DataFrame:
    """One bar per result of usable aggregate responses; epoch milliseconds -> UTC date."""
    p = F.from_json(F.col(json_col), BARS_PAYLOAD)
    ok = payloads.select(p.alias("p")).filter(F.col("p.status").isin(*USABLE_BAR_STATUS)
                                               & (F.size("p.results") > 0))
    return (ok.select(F.col("p.ticker").alias("ticker"), F.explode("p.results").alias("r"))
            .select("ticker", F.to_date(F.timestamp_millis(F.col("r.t"))).alias("date"),
                    F.col("r.o").alias("open"), F.col("r.h").alias("high"),
                    F.col("r.l").alias("low"), F.col("r.c").alias("close"),
                    F.col("r.v").cast("bigint").alias("volume")))


def normalize_earnings(payloads: DataFrame, json_col: str = "payload", limit: int | None = None) -> DataFrame:
    """The earnings rows per ticker, or the first ``limit`` in payload order; period = yyyy-MM of the
    report date, updated_at = the report date."""
    rows = payloads.select("ticker", F.posexplode(F.from_json(F.col(json_col), EARNINGS_PAYLOAD))
                           .alias("pos", "e"))
    return ((rows if limit is None else rows.filter(F.col("pos") < limit))
            .select("ticker", F.substring("e.date", 1, 7).alias("period"),
                    F.col("e.epsActual").alias("eps_actual"),
                    F.col("e.epsEstimated").alias("eps_estimate"),
                    F.col("e.revenueActual").alias("revenue_actual"),
                    F.col("e.revenueEstimated").alias("revenue_estimate"),
                    F.col("e.date").alias("updated_at")))


def analyst_rating(buy: Column, strong_buy: Column, hold: Column, sell: Column,
                   strong_sell: Column) -> Column:
    """BUY when buys beat both sells and holds, SELL symmetrically, HOLD when any count is
    non-zero, else NULL (missing counts read as 0)."""
    b = F.coalesce(buy, F.lit(0)) + F.coalesce(strong_buy, F.lit(0))
    s = F.coalesce(sell, F.lit(0)) + F.coalesce(strong_sell, F.lit(0))
    h = F.coalesce(hold, F.lit(0))
    return (F.when((b > s) & (b > h), F.lit("BUY"))
            .when((s > b) & (s > h), F.lit("SELL"))
            .when((b + s + h) > 0, F.lit("HOLD")))


def enrich_analyst(earnings: DataFrame, ratings: DataFrame, json_col: str = "payload") -> DataFrame:
    """Attach each ticker's analyst target price and rating to its earnings rows."""
    r = F.from_json(F.col(json_col), RATINGS_PAYLOAD)
    per_ticker = ratings.select("ticker", r.alias("r")).select(
        "ticker", F.col("r.targetPrice").alias("analyst_target_price"),
        analyst_rating(F.col("r.buy"), F.col("r.strongBuy"), F.col("r.hold"), F.col("r.sell"),
                       F.col("r.strongSell")).alias("analyst_rating"))
    return earnings.join(per_ticker, "ticker", "left")
