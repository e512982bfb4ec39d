"""The morning decision run replayed over the whole decision history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.asof import asof_latest, asof_latest_blocked
from tidemark.operators.broker import mid_at
from tidemark.operators.risk import RiskParams, account_halts, check_reason, position_size
from tidemark.operators.verdicts import agreement_gate, parse_entry_verdicts
from tidemark.plans.common import Tables
from tidemark.plans.nightly import build_price_bars


def with_held(decisions: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``held``: the symbols of the latest snapshot day that had begun when each decision was made.

    A day's symbols form one short list, so decisions are never paired with positions.
    """
    seen = positions.groupBy(F.to_date("snapshot_at").alias("day"), "symbol").agg(F.min("snapshot_at").alias("seen_at"))
    days = seen.groupBy("day").agg(F.min("seen_at").alias("first_at"), F.collect_list(F.struct("symbol", "seen_at")).alias("today"))
    # one row per day on both sides of this lookup
    before = asof_latest(decisions.select(F.to_date("decided_at").alias("day")).distinct(), days.withColumnRenamed("today", "earlier"),
                         [], F.col("day"), F.col("day"), ["earlier"], strict=True)
    rows = decisions.withColumn("day", F.to_date("decided_at")).join(before, "day", "left").join(days, "day", "left")
    known = F.when(F.col("first_at") <= F.col("decided_at"), F.filter("today", lambda s: s["seen_at"] <= F.col("decided_at")))
    held = F.transform(F.coalesce(known.otherwise(F.col("earlier")), F.array()), lambda s: s["symbol"])
    return rows.select(*decisions.columns, held.alias("held"))


def replayed(tables: Tables, decisions: DataFrame, account: int | None = None, p: RiskParams = RiskParams()) -> DataFrame:
    """Every decision resolved anew, whatever became of it: (id, ticker, decided_at, action_taken, skip_reason,
    portfolio_value, qty, entry_price, position_size, stop_loss_price).

    The account's newest value at that moment gives the sizes.  Without one, or beyond a loss
    limit, a decision stays PENDING.  Without a quote the last close before the day is the price.
    """
    if account is None:
        account = tables.account_equity.agg(F.min("account_id")).first()[0]
    halts = account_halts(tables.account_equity.filter(F.col("account_id") == F.lit(account)), p)
    rows = decisions.select("id", "ticker", "tier", "decided_at", "quant_action", F.lit(account).cast("bigint").alias("account_id"))
    rows = asof_latest_blocked(rows, halts, ["account_id"], "decided_at", "snapshot_at", ["portfolio_value", "halted"],
                               ["snapshot_at", "portfolio_value"])
    sessions = tables.market_calendar.groupBy(F.col("cal_date").alias("day")).agg(F.max("is_open").alias("is_open"))
    rows = rows.withColumn("day", F.to_date("decided_at")).join(sessions, "day", "left").drop("day")
    rows = agreement_gate(rows.join(parse_entry_verdicts(decisions, tables.model_responses).select("id", "verdict"), "id"))

    bars = build_price_bars(tables.bar_landing).select("ticker", "date", "atr_14", "close")
    rows = asof_latest(mid_at(rows, tables.quote_ticks, "ticker", "decided_at"), bars, ["ticker"], F.to_date("decided_at"),
                       F.col("date"), ["atr_14", "close"], strict=True).withColumn("price", F.coalesce("mid", "close"))
    value = F.col("portfolio_value")
    rows = with_held(position_size(rows, value, F.col("price"), F.col("atr_14"), F.col("size_modifier"), F.col("tier"), p),
                     tables.broker_positions)
    broken = check_reason(F.col("qty"), F.size("held"), F.array_contains("held", F.col("ticker")), F.col("ticker"),
                          F.col("qty") * F.col("price") / value, p)

    def outcome(action, reason):
        return F.struct(action.alias("action"), reason.alias("reason"))

    result = (F.when(~F.coalesce("is_open", F.lit(False)), outcome(F.lit("SKIP"), F.lit("market closed")))
              .when(value.isNull(), outcome(F.lit("PENDING"), F.lit("no account value")))
              .when(F.col("halted"), outcome(F.lit("PENDING"), F.lit("halted")))
              .when(F.col("action") == "SKIP", outcome(F.lit("SKIP"), F.col("skip_reason")))
              .when(broken.isNotNull(), outcome(F.lit("SKIP"), F.concat(F.lit("pre-trade: "), broken)))
              .otherwise(outcome(F.col("action"), F.lit(None).cast("string"))))
    rows = rows.withColumn("result", result)
    traded = F.col("result.action").isin("BUY", "SELL")
    return rows.select("id", "ticker", "decided_at", F.col("result.action").alias("action_taken"),
                       F.col("result.reason").alias("skip_reason"), "portfolio_value", F.when(traded, F.col("qty")).alias("qty"),
                       F.when(traded, F.col("price")).alias("entry_price"),
                       F.when(traded, F.col("dollar_amount")).alias("position_size"),
                       F.when(traded, F.col("stop_loss_price")).alias("stop_loss_price"))


def decision_replay(spark: SparkSession, tables_dir: str, account: int | None = None) -> DataFrame:
    """What the decision run would have done with every decision of the history."""
    tables = Tables(spark, tables_dir)
    return replayed(tables, tables.decision_log, account).select(
        "id", "ticker", F.col("action_taken").alias("action"), F.col("skip_reason").alias("reason"), "portfolio_value", "qty",
        F.col("position_size").alias("dollar_amount"), "stop_loss_price")
