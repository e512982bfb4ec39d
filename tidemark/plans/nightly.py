"""Nightly pipeline: landed bars, news and fundamentals to silver tables, features,
screens and event triggers.

Each function takes ``(spark, tables_dir)`` plus run parameters and returns a
lazy DataFrame; ``tidemark.plans.jobs`` writes them to their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import parse_timestamp
from tidemark.operators import quality
from tidemark.operators.features import latest_features
from tidemark.operators.indicators import IndicatorParams, add_indicators
from tidemark.operators.screens import (ScreenParams, cik_ticker_map, filing_triggers,
                                        tier2_screen, volume_spikes)
from tidemark.operators.sentiment import add_sentiment
from tidemark.plans.common import Tables, resolve_as_of
from tidemark.session import checkpoint_dir

NEWS_COLUMNS = ["id", "ticker", "published_at", "headline", "summary", "full_text", "source",
                "raw_json", "sentiment_score", "sentiment_label"]
FUNDAMENTAL_COLUMNS = ["ticker", "period", "eps_actual", "eps_estimate", "revenue_actual",
                       "revenue_estimate", "guidance_high", "guidance_low", "guidance_sentiment",
                       "analyst_target_price", "analyst_rating", "updated_at"]


def build_price_bars(raw_bars: DataFrame, params: IndicatorParams = IndicatorParams()) -> DataFrame:
    """Dedup landed bars (latest landing wins), add indicators, then drop invalid bars.

    The (ticker, date) dedup is a grouped aggregate with map-side partial
    aggregation, hashed on (ticker, date): a ticker whose copies make up a
    large share of the landing is spread over many tasks and collapsed
    before anything is keyed by ticker alone.  Only then are the bars
    shuffled by ticker for the indicator pass, at most one row per session.
    Indicators see the deduplicated series before validation, so a bad bar
    still counts as its neighbours' previous bar.
    """
    deduped = quality.dedup(raw_bars, ["ticker", "date"], "landed_at", keep="latest")
    with_ind = add_indicators(deduped, params)
    return quality.expect(with_ind, quality.BAR_RULES)


def valid_bars(raw_bars: DataFrame) -> DataFrame:
    """The same bars without indicators, for jobs that need only prices or tickers."""
    return quality.expect(quality.dedup(raw_bars, ["ticker", "date"], "landed_at", keep="latest"), quality.BAR_RULES)


def bar_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ``price_bars``: one row per ticker and session with RSI, MACD, ATR, volume ratio."""
    return build_price_bars(Tables(spark, tables_dir).bar_landing)


def first_news(raw_news: DataFrame) -> DataFrame:
    """First arrival per article id among rows with id and ticker."""
    kept = quality.expect(raw_news, quality.NEWS_RULES)
    return quality.dedup(kept, ["id"], "landed_at", keep="first")


def build_news(raw_news: DataFrame, scorer=None) -> DataFrame:
    """First arrival per article id among rows with id and ticker, with sentiment attached."""
    return add_sentiment(first_news(raw_news), scorer).select(*NEWS_COLUMNS)


# First arrival per id (ties broken by the remaining columns, NULLs first), keyword
# sentiment over headline + summary cut at 512 characters.
NEWS_FIRST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at, ticker NULLS FIRST,
           published_at NULLS FIRST, headline NULLS FIRST, summary NULLS FIRST,
           full_text NULLS FIRST, source NULLS FIRST, raw_json NULLS FIRST) AS rn
  FROM news_landing WHERE id IS NOT NULL AND ticker IS NOT NULL) WHERE rn = 1
"""

NEWS_INGEST_SQL = f"""
WITH f AS ({NEWS_FIRST_SQL}),
t AS (SELECT *, substring(concat_ws(' ', headline, summary), 1, 512) AS txt FROM f),
h AS (SELECT *, lower(txt) AS x FROM t),
k AS (SELECT *, CAST(
        (contains(x, 'miss'))::INT + (contains(x, 'misses'))::INT + (contains(x, 'missed'))::INT
      + (contains(x, 'disappoints'))::INT + (contains(x, 'disappointing'))::INT
      + (contains(x, 'downgrade'))::INT + (contains(x, 'downgraded'))::INT
      + (contains(x, 'cuts guidance'))::INT + (contains(x, 'lowered guidance'))::INT
      + (contains(x, 'warning'))::INT + (contains(x, 'profit warning'))::INT + (contains(x, 'warns'))::INT
      + (contains(x, 'revenue decline'))::INT + (contains(x, 'recall'))::INT
      + (contains(x, 'investigation'))::INT + (contains(x, 'lawsuit'))::INT + (contains(x, 'layoffs'))::INT
      + (contains(x, 'bankruptcy'))::INT + (contains(x, 'default'))::INT + (contains(x, 'fraud'))::INT
      + (contains(x, 'scandal'))::INT + (contains(x, 'loss wider'))::INT + (contains(x, 'guidance cut'))::INT
      AS INTEGER) AS hits FROM h)
SELECT id, ticker, published_at, headline, summary, full_text, source, raw_json,
       CAST(CASE WHEN length(trim(txt)) = 0 THEN NULL
                 WHEN hits = 0 THEN 0.0 WHEN hits = 1 THEN -0.4 ELSE -0.75 END AS DOUBLE) AS sentiment_score,
       CASE WHEN hits > 0 THEN 'negative' ELSE 'neutral' END AS sentiment_label
FROM k
"""


def news_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ``news``: one row per article id, first arrival, with a signed sentiment score."""
    return build_news(Tables(spark, tables_dir).news_landing)


def build_fundamentals(raw: DataFrame) -> DataFrame:
    """First arrival per (ticker, period); ``updated_at`` parsed to a timestamp."""
    kept = quality.expect(raw, quality.FUNDAMENTALS_RULES)
    first = quality.dedup(kept, ["ticker", "period"], "landed_at", keep="first")
    return first.withColumn("updated_at", parse_timestamp(F.col("updated_at"))) \
        .select(*FUNDAMENTAL_COLUMNS)


FUNDAMENTALS_INGEST_SQL = """
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, period ORDER BY landed_at,
             eps_actual NULLS FIRST, eps_estimate NULLS FIRST, revenue_actual NULLS FIRST,
             revenue_estimate NULLS FIRST, guidance_high NULLS FIRST, guidance_low NULLS FIRST,
             guidance_sentiment NULLS FIRST, analyst_target_price NULLS FIRST,
             analyst_rating NULLS FIRST, updated_at NULLS FIRST) AS rn
    FROM fundamentals_landing WHERE ticker IS NOT NULL AND period IS NOT NULL) WHERE rn = 1)
SELECT ticker, period, eps_actual, eps_estimate, revenue_actual, revenue_estimate, guidance_high,
       guidance_low, guidance_sentiment, analyst_target_price, analyst_rating,
       coalesce(try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ'),
                try_strptime(updated_at, '%Y-%m-%d %H:%M:%S'),
                try_strptime(updated_at, '%Y-%m-%d')) AS updated_at
FROM first
"""


def fundamentals_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ``fundamentals``: first arrival per ticker and period."""
    return build_fundamentals(Tables(spark, tables_dir).fundamentals_landing)


def feature_store_update(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Latest warm feature row per ticker on ``as_of`` (the upsert source rows)."""
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables.bar_landing, "date", as_of)
    return latest_features(build_price_bars(tables.bar_landing), as_of)


def screen_tier2(spark: SparkSession, tables_dir: str, as_of=None,
                 params: ScreenParams = ScreenParams()) -> DataFrame:
    """Tier2 momentum candidates of the night."""
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables.bar_landing, "date", as_of)
    features = latest_features(build_price_bars(tables.bar_landing), as_of)
    return tier2_screen(features, as_of, params)


def market_caps(landed: DataFrame) -> DataFrame:
    """Market capitalisation per ticker and session: the latest landing counts, and nothing where that is NULL or 0."""
    last = landed.filter(F.col("ticker").isNotNull()).groupBy("ticker", "date").agg(
        F.max(F.struct("landed_at", "market_cap")).alias("m"))
    return last.select("ticker", "date", F.col("m.market_cap").alias("market_cap")).filter(F.col("market_cap") != 0)


def liquidity_screen(spark: SparkSession, tables_dir: str, as_of=None, min_avg_volume: float = 1_000_000,
                     min_market_cap: int = 2_000_000_000, params: ScreenParams = ScreenParams()) -> DataFrame:
    """Momentum candidates among large companies whose shares trade briskly.

    Volume is judged by its 20-day mean, not by the day's own, and size by the newest market
    capitalisation known for the feature row's date.  A missing value fails its rule.
    """
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables.bar_landing, "date", as_of)
    rsi = F.col("rsi_14")
    moved = (latest_features(build_price_bars(tables.bar_landing), as_of)
             .withColumn("avg_volume_20d", F.try_divide("volume", "vol_ratio_20d"))
             .filter(((rsi < params.rsi_low) | (rsi > params.rsi_high))
                     & (F.abs("price_change_5d") > params.min_abs_change)
                     & (F.col("avg_volume_20d") > min_avg_volume)))
    caps = market_caps(tables.market_cap_landing).withColumnRenamed("date", "cap_date")
    sizes = (caps.join(moved.select("ticker", "date"), "ticker").filter(F.col("cap_date") <= F.col("date"))
             .groupBy("ticker").agg(F.max_by("market_cap", "cap_date").alias("market_cap")))
    return (moved.join(sizes, "ticker").filter(F.col("market_cap") > min_market_cap)
            .select("ticker", F.lit(as_of.isoformat()).cast("date").alias("screen_date"), "rsi_14",
                    "price_change_5d", "avg_volume_20d", "market_cap"))


def universe_from_bars(price_bars: DataFrame) -> DataFrame:
    """Distinct tickers that have published bars."""
    return price_bars.select("ticker").distinct()


CIK_TICKER_MAP_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC,
             open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM bar_landing) WHERE rn = 1),
universe AS (SELECT DISTINCT ticker FROM latest
             WHERE ticker IS NOT NULL AND coalesce(volume > 0, false) AND coalesce(close > 0, false)),
entries AS (SELECT CASE WHEN length(CAST(cik_str AS VARCHAR)) >= 10 THEN CAST(cik_str AS VARCHAR)
                        ELSE lpad(CAST(cik_str AS VARCHAR), 10, '0') END AS cik10,
                   upper(trim(ticker)) AS ticker, entry_no
            FROM company_directory WHERE ticker IS NOT NULL)
SELECT cik10, arg_max(ticker, entry_no) AS ticker FROM entries
WHERE ticker IN (SELECT ticker FROM universe) GROUP BY 1
"""


def cik_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company id (10 digits) -> followed ticker."""
    tables = Tables(spark, tables_dir)
    bars = valid_bars(tables.bar_landing)
    return cik_ticker_map(tables.company_directory, universe_from_bars(bars))


def build_tier3(features: DataFrame, tier2: DataFrame, price_bars: DataFrame,
                filings: DataFrame, directory: DataFrame, as_of,
                params: ScreenParams = ScreenParams()) -> DataFrame:
    spikes = volume_spikes(features, tier2, as_of, params)
    mapping = cik_ticker_map(directory, universe_from_bars(price_bars))
    return spikes.unionByName(filing_triggers(filings, mapping, as_of, params))


def screen_tier3(spark: SparkSession, tables_dir: str, as_of=None,
                 params: ScreenParams = ScreenParams()) -> DataFrame:
    """Tier3 event candidates: volume spikes not screened as tier2, and 8-K filings."""
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables.bar_landing, "date", as_of)
    checkpoint_dir(spark)
    # both screens read the features, which take a pass over each ticker's history
    features = latest_features(build_price_bars(tables.bar_landing), as_of).checkpoint()
    tier2 = tier2_screen(features, as_of, params)
    return build_tier3(features, tier2, valid_bars(tables.bar_landing), tables.filing_feed, tables.company_directory,
                       as_of, params)


def sector_spillover(spark: SparkSession, tables_dir: str, as_of=None, min_peers: int = 3,
                     sector_move: float = 0.03, own_move: float = 0.01) -> DataFrame:
    """Momentum spilling across a sector: tickers whose own 5-session move is still small
    while the mean move of their sector peers (the ticker itself excluded) is large.

    Sectors come from the company directory (largest entry per ticker).  Per
    sector sums and counts come from one grouped aggregate; each ticker's
    peer mean is (sector sum - own) / (sector count - 1), so no ticker is
    paired with another.
    """
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables.bar_landing, "date", as_of)
    features = latest_features(build_price_bars(tables.bar_landing), as_of) \
        .filter(F.col("price_change_5d").isNotNull())
    sectors = (tables.company_directory.filter(F.col("ticker").isNotNull())
               .groupBy(F.upper(F.trim("ticker")).alias("ticker"))
               .agg(F.max(F.struct("entry_no", "sector")).alias("s"))
               .select("ticker", F.col("s.sector").alias("sector")))
    rows = features.join(sectors, "ticker")
    totals = rows.groupBy("sector").agg(F.sum("price_change_5d").alias("total"),
                                        F.count(F.lit(1)).alias("members"))
    peers = (rows.join(totals, "sector")
             .filter(F.col("members") - 1 >= min_peers)
             .withColumn("peer_move", (F.col("total") - F.col("price_change_5d"))
                         / (F.col("members") - 1)))
    hit = peers.filter((F.abs("peer_move") > sector_move)
                       & (F.abs("price_change_5d") < own_move))
    return hit.select(
        "ticker", F.lit(as_of.isoformat()).cast("date").alias("screen_date"),
        F.lit("tier3").alias("tier"),
        F.concat(F.lit("Sector spillover: "), F.col("sector"), F.lit(" peers "),
                 F.round(F.col("peer_move") * 100, 1).cast("string"), F.lit("% over 5d, own "),
                 F.round(F.col("price_change_5d") * 100, 1).cast("string"), F.lit("%"))
        .alias("trigger_reason"),
        F.lit("SECTOR_SPILLOVER").alias("tier3_event"),
        F.concat(F.col("sector"), F.lit(" ("), (F.col("members") - 1).cast("string"),
                 F.lit(" peers)")).alias("tier3_event_detail"))
