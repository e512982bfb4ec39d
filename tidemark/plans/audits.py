"""Nightly data-quality audits over bars, news and decisions.

Each ``chk_*`` check returns its offending (or listed) rows; ``table_audit``
runs them all and reports one row per check with its row count.  Checks
marked "empty means pass" fail when they return rows.  The ``*_SQL``
constants restate each check in plain SQL over the landed tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.features import latest_features, momentum
from tidemark.operators.trades import closed_buys, open_buys
from tidemark.plans.common import Tables, day, resolve_as_of
from tidemark.plans.morning import context_cache_build
from tidemark.plans.nightly import NEWS_INGEST_SQL, build_news, build_price_bars, valid_bars
from tidemark.plans.reports import candidates_per_night
from tidemark.tables.sinks import ensure_table, read_current

KNOWN_EXIT_REASONS = ("STOP_LOSS_HIT", "LLM_EXIT")


def _window(df: DataFrame, col, as_of: dt.date, days: int) -> DataFrame:
    return df.filter((col >= day(as_of - dt.timedelta(days=days))) & (col <= day(as_of)))


def bars_freshness(spark: SparkSession, tables_dir: str, as_of=None, days: int = 10) -> DataFrame:
    """Per bar date of the last ``days`` days: rows, tickers, NULL indicator counts."""
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables.bar_landing, "date", as_of)
    bars = _window(build_price_bars(tables.bar_landing), F.col("date"), as_of, days)

    def nulls(c):
        return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint")

    return bars.groupBy("date").agg(
        F.count(F.lit(1)).alias("bars"), F.countDistinct("ticker").alias("tickers"),
        nulls("rsi_14").alias("null_rsi"), nulls("macd").alias("null_macd"),
        nulls("atr_14").alias("null_atr"), nulls("vol_ratio_20d").alias("null_vol_ratio"))


def bars_dupes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Landed (ticker, date) pairs with more than one row."""
    return (Tables(spark, tables_dir).bar_landing.groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1))


BARS_DUPES_SQL = """
SELECT ticker, date, count(*) AS copies FROM bar_landing GROUP BY 1, 2 HAVING count(*) > 1
"""


def news_freshness(spark: SparkSession, tables_dir: str, as_of=None, days: int = 10) -> DataFrame:
    """Per publication day of the last ``days`` days: articles, tickers, unscored articles."""
    tables = Tables(spark, tables_dir)
    news = build_news(tables.news_landing)
    as_of = resolve_as_of(tables.news_landing, "published_at", as_of)
    pub = F.to_date("published_at")
    return (_window(news, pub, as_of, days).groupBy(pub.alias("day"))
            .agg(F.count(F.lit(1)).alias("articles"), F.countDistinct("ticker").alias("tickers"),
                 F.sum(F.when(F.col("sentiment_score").isNull(), 1).otherwise(0))
                 .cast("bigint").alias("unscored")))


NEWS_FRESHNESS_SQL = f"""
WITH n AS ({NEWS_INGEST_SQL}),
d AS (SELECT max(CAST(published_at AS DATE)) AS as_of FROM news_landing)
SELECT CAST(published_at AS DATE) AS day, count(*) AS articles, count(DISTINCT ticker) AS tickers,
       count(*) FILTER (WHERE sentiment_score IS NULL) AS unscored
FROM n, d WHERE CAST(published_at AS DATE) BETWEEN as_of - 10 AND as_of GROUP BY 1
"""


def news_dupes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Article ids landed more than once."""
    return (Tables(spark, tables_dir).news_landing.filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1))


NEWS_DUPES_SQL = """
SELECT id, count(*) AS copies FROM news_landing WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def _log(spark, tables_dir, as_of):
    log = Tables(spark, tables_dir).decision_log
    return log, resolve_as_of(log, "decided_at", as_of)


def stranded(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Decisions still PENDING from before ``as_of``."""
    log, as_of = _log(spark, tables_dir, as_of)
    return (log.filter((F.col("action_taken") == "PENDING")
                       & (F.to_date("decided_at") < day(as_of)))
            .select("id", "ticker", "decided_at"))


STRANDED_SQL = """
SELECT id, ticker, decided_at FROM decision_log
WHERE action_taken = 'PENDING'
  AND CAST(decided_at AS DATE) < (SELECT max(CAST(decided_at AS DATE)) FROM decision_log)
"""


def decision_fields(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Resolved decisions with an inconsistent field; the first problem found."""
    log, _ = _log(spark, tables_dir, as_of)
    act = F.col("action_taken")
    traded = act.isin("BUY", "SELL")
    problem = (F.when(F.col("llm_verdict").isNull(), "missing verdict")
               .when((act == "SKIP") & F.col("skip_reason").isNull(), "skip without reason")
               .when(traded & F.col("entry_price").isNull(), "missing entry price")
               .when(traded & F.col("position_size").isNull(), "missing size")
               .when((act == "BUY") & F.col("stop_loss_price").isNull(), "missing stop"))
    return (log.filter((act != "PENDING")
                       & (F.coalesce(F.col("skip_reason"), F.lit("")) != "market closed"))
            .select("id", "action_taken", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


DECISION_FIELDS_SQL = """
SELECT * FROM (
  SELECT id, action_taken,
         CASE WHEN llm_verdict IS NULL THEN 'missing verdict'
              WHEN action_taken = 'SKIP' AND skip_reason IS NULL THEN 'skip without reason'
              WHEN action_taken IN ('BUY', 'SELL') AND entry_price IS NULL THEN 'missing entry price'
              WHEN action_taken IN ('BUY', 'SELL') AND position_size IS NULL THEN 'missing size'
              WHEN action_taken = 'BUY' AND stop_loss_price IS NULL THEN 'missing stop' END AS problem
  FROM decision_log
  WHERE action_taken <> 'PENDING' AND coalesce(skip_reason, '') <> 'market closed')
WHERE problem IS NOT NULL
"""


def decision_dupes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Tickers with more than one decision on the same day."""
    log, _ = _log(spark, tables_dir, as_of)
    return (log.groupBy("ticker", F.to_date("decided_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("decisions")).filter(F.col("decisions") > 1))


DECISION_DUPES_SQL = """
SELECT ticker, CAST(decided_at AS DATE) AS day, count(*) AS decisions
FROM decision_log GROUP BY 1, 2 HAVING count(*) > 1
"""


def open_positions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Open BUY decisions and their days open."""
    log, as_of = _log(spark, tables_dir, as_of)
    return open_buys(log).select("id", "ticker", "entry_price",
                                 F.datediff(day(as_of), F.to_date("decided_at")).alias("days_open"))


OPEN_POSITIONS_SQL = """
SELECT id, ticker, entry_price,
       CAST((SELECT max(CAST(decided_at AS DATE)) FROM decision_log) - CAST(decided_at AS DATE) AS INTEGER) AS days_open
FROM decision_log WHERE action_taken = 'BUY' AND exit_price IS NULL
"""


def exit_fields(spark: SparkSession, tables_dir: str, as_of=None, tolerance: float = 0.001) -> DataFrame:
    """Closed decisions with an unknown exit reason, partial exit, or inconsistent pnl_pct."""
    log, _ = _log(spark, tables_dir, as_of)
    entry, exit_ = F.col("entry_price"), F.col("exit_price")
    implied = (exit_ - entry) / entry
    problem = (F.when(~F.coalesce(F.col("exit_reason").isin(*KNOWN_EXIT_REASONS), F.lit(False)),
                      "unknown exit reason")
               .when(F.col("pnl").isNull() | F.col("pnl_pct").isNull() | F.col("hold_days").isNull(),
                     "partial exit")
               .when((entry != 0) & (F.abs(F.col("pnl_pct") - implied) > tolerance),
                     "pnl_pct mismatch"))
    return (log.filter(exit_.isNotNull()).select("id", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


EXIT_FIELDS_SQL = """
SELECT * FROM (
  SELECT id,
         CASE WHEN exit_reason IS NULL OR exit_reason NOT IN ('STOP_LOSS_HIT', 'LLM_EXIT') THEN 'unknown exit reason'
              WHEN pnl IS NULL OR pnl_pct IS NULL OR hold_days IS NULL THEN 'partial exit'
              WHEN entry_price <> 0 AND abs(pnl_pct - (exit_price - entry_price) / entry_price) > 0.001
                THEN 'pnl_pct mismatch' END AS problem
  FROM decision_log WHERE exit_price IS NOT NULL)
WHERE problem IS NOT NULL
"""


def closed_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """All closed BUY positions, newest first."""
    log, _ = _log(spark, tables_dir, as_of)
    return (closed_buys(log)
            .select("id", "ticker", "decided_at", "entry_price", "exit_price", "exit_reason",
                    "pnl", "pnl_pct", "hold_days")
            .orderBy(F.col("decided_at").desc(), F.col("id").desc()))


CLOSED_SUMMARY_SQL = """
SELECT id, ticker, decided_at, entry_price, exit_price, exit_reason, pnl, pnl_pct, hold_days
FROM decision_log WHERE action_taken = 'BUY' AND exit_price IS NOT NULL
"""


def feature_gap(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Tickers with a bar on the latest bar date but no feature row dated that day."""
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables.bar_landing, "date", as_of)
    bars = valid_bars(tables.bar_landing).filter(F.col("date") <= day(as_of))
    latest_day = bars.agg(F.max("date").alias("date"))
    on_day = bars.join(latest_day, "date").select("ticker", "date")
    feats = latest_features(build_price_bars(tables.bar_landing), as_of).select("ticker", "date")
    return on_day.join(feats, ["ticker", "date"], "left_anti")


def _nightly_features(spark: SparkSession, tables_dir: str, as_of, days: int, warehouse_dir: str | None = None):
    """Feature rows of the window: those in the published table if a warehouse is given, else what each night would
    have written (per ticker and session, the warm bar of that night with its 5-session momentum)."""
    tables = Tables(spark, tables_dir)
    if warehouse_dir is not None:
        written = ensure_table(spark, f"{warehouse_dir}/quant_features", schemas.QUANT_FEATURES)
        return _window(written, F.col("date"), resolve_as_of(written, "date", as_of), days)
    as_of = resolve_as_of(tables.bar_landing, "date", as_of)
    w = Window.partitionBy("ticker").orderBy("date")
    warm = build_price_bars(tables.bar_landing).filter(
        F.col("rsi_14").isNotNull() & (F.col("date") <= day(as_of)))
    rows = warm.withColumn("price_change_5d", momentum(F.col("close"), F.lag("close", 5).over(w)))
    return _window(rows, F.col("date"), as_of, days)


def features_freshness(spark: SparkSession, tables_dir: str, as_of=None, days: int = 10, warehouse_dir: str | None = None) -> DataFrame:
    """Per feature date of the last ``days`` days: rows, tickers, rows without momentum."""
    rows = _nightly_features(spark, tables_dir, as_of, days, warehouse_dir)
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("ticker").alias("tickers"),
        F.sum(F.when(F.col("price_change_5d").isNull(), 1).otherwise(0)).cast("bigint")
        .alias("null_change"))


def features_dupes(spark: SparkSession, tables_dir: str, as_of=None, days: int = 10, warehouse_dir: str | None = None) -> DataFrame:
    """Feature (ticker, date) pairs written more than once (empty means pass)."""
    rows = _nightly_features(spark, tables_dir, as_of, days, warehouse_dir)
    return (rows.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def candidates_daily(spark: SparkSession, tables_dir: str, as_of=None, days: int = 10) -> DataFrame:
    """Per screen night and tier over the last ``days`` days: candidate rows and distinct tickers."""
    return candidates_per_night(spark, tables_dir, as_of, days)


def context_summary(spark: SparkSession, tables_dir: str, as_of=None, warehouse_dir: str | None = None) -> DataFrame:
    """Rows and distinct tickers of the day's context table: the published one if a warehouse is given."""
    ctx = read_current(spark, f"{warehouse_dir}/context_cache") if warehouse_dir is not None else None
    if ctx is None:
        ctx = context_cache_build(spark, tables_dir, as_of)
    return ctx.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ticker").alias("tickers"))


def decisions_daily(spark: SparkSession, tables_dir: str, as_of=None, days: int = 10) -> DataFrame:
    """Per decision day of the last ``days`` days and action: rows and tickers."""
    log, as_of = _log(spark, tables_dir, as_of)
    d = F.to_date("decided_at")
    return (_window(log, d, as_of, days).groupBy(d.alias("day"), "action_taken")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ticker").alias("tickers")))


DECISIONS_DAILY_SQL = """
WITH d AS (SELECT max(CAST(decided_at AS DATE)) AS as_of FROM decision_log)
SELECT CAST(decided_at AS DATE) AS day, action_taken, count(*) AS rows, count(DISTINCT ticker) AS tickers
FROM decision_log, d WHERE CAST(decided_at AS DATE) BETWEEN as_of - 10 AND as_of GROUP BY 1, 2
"""


# Checks of the audit, with whether an empty result means pass.
AUDIT_CHECKS = (
    ("chk_bars_freshness", bars_freshness, False),
    ("chk_bars_dupes", bars_dupes, True),
    ("chk_news_freshness", news_freshness, False),
    ("chk_news_dupes", news_dupes, True),
    ("chk_stranded", stranded, True),
    ("chk_decision_fields", decision_fields, True),
    ("chk_decision_dupes", decision_dupes, True),
    ("chk_open_positions", open_positions, False),
    ("chk_exit_fields", exit_fields, True),
    ("chk_closed_summary", closed_summary, False),
)


def table_audit(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One row per check: its name, row count and pass flag (NULL for listings)."""
    parts = []
    for name, check, empty_passes in AUDIT_CHECKS:
        n = check(spark, tables_dir, as_of).agg(F.count(F.lit(1)).alias("rows"))
        passed = (F.col("rows") == 0) if empty_passes else F.lit(None).cast("boolean")
        parts.append(n.select(F.lit(name).alias("check"), F.col("rows").cast("bigint").alias("rows"),
                              passed.alias("passed")))
    return reduce(DataFrame.unionByName, parts)
