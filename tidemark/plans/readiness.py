"""Whether the paper-trading record is good enough to trade real money."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.risk import loss_halt
from tidemark.operators.trades import closed_buys
from tidemark.plans import metrics, reports
from tidemark.plans.common import Tables


def go_live_checklist(spark: SparkSession, tables_dir: str, account: int | None = None,
                      benchmark: str | None = None) -> DataFrame:
    """One row per criterion, with its value over the whole history and whether it is met.

    Defaults are the account with the smallest id and the alphabetically first watchlist ticker.
    A criterion without a value is not met.
    """
    tables = Tables(spark, tables_dir)
    if account is None:
        account = tables.account_equity.agg(F.min("account_id")).first()[0]
    if benchmark is None:
        benchmark = (tables.company_directory.filter(F.col("universe_tier") == "tier1")
                     .agg(F.min(F.upper(F.trim("ticker")))).first()[0])
    own = F.col("account_id") == F.lit(account)
    equity = tables.account_equity.filter(own)
    days = metrics.daily_values(equity)
    first, last = days.agg(F.min("day"), F.max("day")).first()
    long_enough = F.lit(last) >= F.add_months(F.lit(first), 3)
    alpha = metrics.alpha(spark, tables_dir, first, last, benchmark or "") if first else days.select(
        "account_id", F.lit(None).cast("double").alias("alpha"))

    halted = loss_halt(equity).filter(F.col("reason") == "daily loss").agg(
        F.count_distinct(F.to_date("snapshot_at")).alias("n")).first().n
    months = F.count_distinct(F.trunc("day", "month"))
    wins = closed_buys(tables.decision_log).filter(F.col("pnl") > 0)
    biggest = wins.orderBy(F.col("pnl").desc()).limit(2).agg(F.sum("pnl")).first()[0]

    def row(name: str, source: DataFrame, value: Column, met) -> DataFrame:
        return source.agg(value.cast("double").alias("value")).select(
            F.lit(name).alias("criterion"), "value", F.coalesce(met(F.col("value")), F.lit(False)).alias("passed"))

    kpis = reports.kpis(spark, tables_dir)
    rows = [
        row("closed_trades", kpis, F.max("closed_trades"), lambda v: v >= 50),
        row("profit_factor", kpis, F.max("profit_factor"), lambda v: v > 1.5),
        row("alpha", alpha.filter(own), F.max("alpha"), lambda v: (v > 0) & long_enough),
        row("max_drawdown", metrics.max_drawdown(spark, tables_dir).filter(own), F.max("max_drawdown"), lambda v: v > -0.10),
        row("halts_per_month", days, F.try_divide(F.lit(halted), months), lambda v: v < 1),
        row("confirm_win_rate", metrics.verdict_win_rates(spark, tables_dir).filter(F.col("llm_verdict") == "CONFIRM"),
            F.max("win_rate"), lambda v: v > 0.55),
        row("top2_share", wins, F.lit(biggest).cast("double") / F.sum("pnl"), lambda v: v <= 0.5),
        row("profit_factor_change", metrics.win_concentration(spark, tables_dir),
            F.max_by(F.struct("pf_change"), "month")["pf_change"], lambda v: v >= 0),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
