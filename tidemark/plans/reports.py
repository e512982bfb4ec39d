"""Trading performance reports over the decision table.

Each report takes ``(spark, tables_dir, as_of=None)``; ``as_of`` defaults to
the date of the newest decision.  Every report is one aggregation or filter
over ``decision_log`` (no joins), so it scales with a single partial
aggregate and a small shuffle of group keys.  The ``*_SQL`` constants state
some results in plain SQL over the landed tables and serve as checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.features import momentum
from tidemark.operators.screens import ScreenParams, cik_ticker_map, extract_cik
from tidemark.operators.trades import closed_buys, open_buys, trade_stats
from tidemark.plans.common import Tables, day, resolve_as_of
from tidemark.plans.nightly import build_price_bars, universe_from_bars


def _decisions(spark: SparkSession, tables_dir: str, as_of):
    log = Tables(spark, tables_dir).decision_log
    return log, resolve_as_of(log, "decided_at", as_of)


def _last_days(log: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    d = F.to_date("decided_at")
    return log.filter((d >= day(as_of - dt.timedelta(days=days))) & (d <= day(as_of)))


def kpis(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One row: closed and open BUY counts, win rate, profit factor, mean % return, total pnl."""
    log, _ = _decisions(spark, tables_dir, as_of)
    buys = log.filter(F.col("action_taken") == "BUY")
    closed = F.col("exit_price").isNotNull()

    def over_closed(c):
        return F.when(closed, c)

    gains = F.sum(over_closed(F.when(F.col("pnl") > 0, F.col("pnl")).otherwise(F.lit(0.0))))
    losses = F.abs(F.sum(over_closed(F.when(F.col("pnl") < 0, F.col("pnl")).otherwise(F.lit(0.0)))))
    return buys.agg(
        F.count(over_closed(F.lit(1))).alias("closed_trades"),
        F.count(F.when(~closed, F.lit(1))).alias("open_trades"),
        F.round(100 * F.avg(over_closed(F.when(F.col("pnl") > 0, 1.0).otherwise(0.0))), 1)
        .alias("win_rate"),
        F.round(F.when(losses != 0, gains / losses), 2).alias("profit_factor"),
        F.round(100 * F.avg(over_closed(F.col("pnl_pct"))), 2).alias("avg_pnl_pct"),
        F.round(F.sum(over_closed(F.col("pnl"))), 2).alias("total_pnl"))



def decisions_per_day(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Decisions per day and action over the last ``days`` days."""
    log, as_of = _decisions(spark, tables_dir, as_of)
    return (_last_days(log, as_of, days)
            .groupBy(F.to_date("decided_at").alias("day"), "action_taken")
            .agg(F.count(F.lit(1)).alias("decisions")))


DECISIONS_PER_DAY_SQL = """
SELECT CAST(decided_at AS DATE) AS day, action_taken, count(*) AS decisions
FROM decision_log
WHERE CAST(decided_at AS DATE) BETWEEN (SELECT max(CAST(decided_at AS DATE)) FROM decision_log) - 30
                                 AND (SELECT max(CAST(decided_at AS DATE)) FROM decision_log)
GROUP BY 1, 2
"""


def verdict_mix(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Counts per (quant action, reviewer verdict, final action), pending rows excluded."""
    log, _ = _decisions(spark, tables_dir, as_of)
    return (log.filter(F.col("action_taken") != "PENDING")
            .groupBy("quant_action", "llm_verdict", "action_taken")
            .agg(F.count(F.lit(1)).alias("decisions")))


VERDICT_MIX_SQL = """
SELECT quant_action, llm_verdict, action_taken, count(*) AS decisions
FROM decision_log WHERE action_taken <> 'PENDING' GROUP BY 1, 2, 3
"""


def signal_performance(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Closed-trade statistics per (quant action, reviewer verdict)."""
    log, _ = _decisions(spark, tables_dir, as_of)
    return (closed_buys(log).groupBy("quant_action", "llm_verdict")
            .agg(F.count(F.lit(1)).alias("trades"), *trade_stats()))



def open_positions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Open BUY positions with entry date, rounded prices and size, days open."""
    log, as_of = _decisions(spark, tables_dir, as_of)
    entry = F.to_date("decided_at")
    return open_buys(log).select(
        "id", "ticker", entry.alias("entry_date"),
        F.round("entry_price", 2).alias("entry_price"),
        F.round("stop_loss_price", 2).alias("stop_loss_price"),
        F.round("position_size", 2).alias("position_size"),
        F.datediff(day(as_of), entry).alias("days_open"))


OPEN_POSITIONS_SQL = """
SELECT id, ticker, CAST(decided_at AS DATE) AS entry_date, round(entry_price, 2) AS entry_price,
       round(stop_loss_price, 2) AS stop_loss_price, round(position_size, 2) AS position_size,
       CAST((SELECT max(CAST(decided_at AS DATE)) FROM decision_log) - CAST(decided_at AS DATE) AS INTEGER) AS days_open
FROM decision_log WHERE action_taken = 'BUY' AND exit_price IS NULL
"""


def skip_reasons(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Skip reasons of the last ``days`` days: count and last time seen."""
    log, as_of = _decisions(spark, tables_dir, as_of)
    return (_last_days(log.filter(F.col("action_taken") == "SKIP"), as_of, days)
            .groupBy("skip_reason")
            .agg(F.count(F.lit(1)).alias("skips"), F.max("decided_at").alias("last_seen")))


SKIP_REASONS_SQL = """
SELECT skip_reason, count(*) AS skips, max(decided_at) AS last_seen
FROM decision_log
WHERE action_taken = 'SKIP'
  AND CAST(decided_at AS DATE) BETWEEN (SELECT max(CAST(decided_at AS DATE)) FROM decision_log) - 30
                                   AND (SELECT max(CAST(decided_at AS DATE)) FROM decision_log)
GROUP BY 1
"""


def recent_closed(spark: SparkSession, tables_dir: str, as_of=None, n: int = 20) -> DataFrame:
    """The ``n`` most recent closed trades (a top-n report; ties by id descending)."""
    log, _ = _decisions(spark, tables_dir, as_of)
    return (closed_buys(log)
            .orderBy(F.col("decided_at").desc(), F.col("id").desc()).limit(n)
            .select("id", "ticker", "decided_at", F.round("entry_price", 2).alias("entry_price"),
                    F.round("exit_price", 2).alias("exit_price"), F.round("pnl", 2).alias("pnl"),
                    F.round(100 * F.col("pnl_pct"), 2).alias("pnl_pct_100"),
                    "exit_reason", "hold_days"))


RECENT_CLOSED_SQL = """
SELECT id, ticker, decided_at, round(entry_price, 2) AS entry_price, round(exit_price, 2) AS exit_price,
       round(pnl, 2) AS pnl, round(100 * pnl_pct, 2) AS pnl_pct_100, exit_reason, hold_days
FROM decision_log WHERE action_taken = 'BUY' AND exit_price IS NOT NULL
ORDER BY decided_at DESC, id DESC LIMIT 20
"""


def candidates_per_night(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Candidates per night and tier over the last ``days`` days.

    Every session of the window is screened in one pass: per ticker and
    session the warm feature row of that night (with its 5-session
    momentum) goes through the tier2 screen, the volume-spike trigger and the
    filing trigger of that night.  No per-night loop, one shuffle by ticker.
    """
    p = ScreenParams()
    tables = Tables(spark, tables_dir)
    bars = build_price_bars(tables.bar_landing)
    as_of = resolve_as_of(tables.bar_landing, "date", as_of)
    start = as_of - dt.timedelta(days=days)
    w = Window.partitionBy("ticker").orderBy("date")
    warm = bars.filter(F.col("rsi_14").isNotNull() & (F.col("date") <= day(as_of)))
    nightly_rows = (warm.withColumn("price_change_5d",
                                    momentum(F.col("close"), F.lag("close", 5).over(w)))
                    .filter(F.col("date") >= day(start)))
    rsi, chg, ratio = F.col("rsi_14"), F.col("price_change_5d"), F.col("vol_ratio_20d")
    is_tier2 = (((rsi < p.rsi_low) | (rsi > p.rsi_high)) & chg.isNotNull()
                & (F.abs(chg) > p.min_abs_change) & (F.col("volume") > p.min_volume))
    tier2 = nightly_rows.filter(is_tier2).select("ticker", F.col("date").alias("night"),
                                                 F.lit("tier2").alias("tier"))
    spikes = nightly_rows.filter((ratio > p.spike_ratio) & ~F.coalesce(is_tier2, F.lit(False))) \
        .select("ticker", F.col("date").alias("night"), F.lit("tier3").alias("tier"))
    mapping = cik_ticker_map(tables.company_directory, universe_from_bars(bars))
    night = F.to_date("fetched_at")
    filings = (tables.filing_feed.filter((night >= day(start)) & (night <= day(as_of)))
               .withColumn("cik10", extract_cik(F.col("link"))).filter(F.col("cik10").isNotNull())
               .join(mapping, "cik10")
               .select("ticker", night.alias("night"), F.lit("tier3").alias("tier")).distinct())
    return (tier2.unionByName(spikes).unionByName(filings)
            .groupBy(F.col("night").alias("screen_date"), "tier")
            .agg(F.count(F.lit(1)).alias("candidates"), F.countDistinct("ticker").alias("tickers")))
