"""Trades that buy and sell signals would have made on past prices, with protective stops.

Whether a signal may open a trade depends on whether the last one is still open, so each
ticker's rows are walked once in date order.  Such a group has one row per session.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRADES = ("ticker STRING, entry_date DATE, entry_price DOUBLE, stop_price DOUBLE, exit_date DATE, "
          "exit_price DOUBLE, exit_reason STRING, return_pct DOUBLE")


def _walk(rows: pd.DataFrame, stop_multiple: float) -> list[dict]:
    trades, trade, stop_distance, sell = [], None, None, False
    for row in rows.sort_values("date").itertuples():
        if trade is None and stop_distance is not None:
            trade = {"ticker": row.ticker, "entry_date": row.date, "entry_price": row.price,
                     "stop_price": row.price - stop_distance}
            trades.append(trade)
        if trade is not None:
            out = None
            if sell:
                out = row.price, "SIGNAL"
            elif row.low <= trade["stop_price"]:
                out = min(row.price, trade["stop_price"]), "STOP_LOSS_HIT"
            if out:
                trade.update(exit_date=row.date, exit_price=out[0], exit_reason=out[1],
                             return_pct=(out[0] - trade["entry_price"]) / trade["entry_price"])
                trade = None
        buys = trade is None and row.quant_action == "BUY" and row.atr_14 > 0
        stop_distance = stop_multiple * row.atr_14 if buys else None
        sell = trade is not None and row.quant_action == "SELL"
    return trades


def backtest(signals: DataFrame, stop_multiple: float = 2.0) -> DataFrame:
    """One row per trade from daily rows with open, low, close, atr_14 and quant_action.

    A BUY opens a trade at the next row's open, with a stop ``stop_multiple`` ATR below; BUYs of
    an open trade do nothing.  The trade ends at the open after a SELL, or once the day's low
    reaches the stop.  The row that ends one trade may order the next.  Where the open is missing
    or not positive, the close stands in.  Exit columns stay NULL for a trade still open at the end.
    """
    columns = [c.split()[0] for c in TRADES.split(", ")]

    def trades_of(rows: pd.DataFrame) -> pd.DataFrame:
        # as objects, a ticker's exit dates can all be missing
        return pd.DataFrame(_walk(rows, stop_multiple), columns=columns, dtype=object)

    price = F.when(F.col("open") > 0, F.col("open")).otherwise(F.col("close"))
    return (signals.select("ticker", "date", price.alias("price"), "low", "atr_14", "quant_action")
            .groupBy("ticker").applyInPandas(trades_of, TRADES))
