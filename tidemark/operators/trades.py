"""Closed-trade statistics shared by the reports and the performance metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def closed_buys(decisions: DataFrame) -> DataFrame:
    """BUY decisions with an exit price."""
    return decisions.filter((F.col("action_taken") == "BUY") & F.col("exit_price").isNotNull())


def open_buys(decisions: DataFrame) -> DataFrame:
    """BUY decisions without an exit price."""
    return decisions.filter((F.col("action_taken") == "BUY") & F.col("exit_price").isNull())


def win_flag() -> Column:
    """1.0 for a winning trade (pnl > 0), 0.0 otherwise (NULL pnl is not a win)."""
    return F.when(F.col("pnl") > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def profit_factor() -> Column:
    """Gross profit / |gross loss|, NULL when there is no loss."""
    gains = F.sum(F.when(F.col("pnl") > 0, F.col("pnl")).otherwise(F.lit(0.0)))
    losses = F.abs(F.sum(F.when(F.col("pnl") < 0, F.col("pnl")).otherwise(F.lit(0.0))))
    return F.when(losses != 0, gains / losses)


def trade_stats() -> list[Column]:
    """win_rate (%), profit_factor, avg_pnl_pct (%), total_pnl over closed trades."""
    return [
        F.round(100 * F.avg(win_flag()), 1).cast("double").alias("win_rate"),
        F.round(profit_factor(), 2).cast("double").alias("profit_factor"),
        F.round(100 * F.avg("pnl_pct"), 2).cast("double").alias("avg_pnl_pct"),
        F.round(F.sum("pnl"), 2).cast("double").alias("total_pnl"),
    ]
