"""RSI, MACD and ATR of series too long for one task, such as minute bars.

Exponential smoothing is linear: a value is what the bars of its own block (a day, say) give, plus the smoothed value
before the block, faded by the number of bars since.  So blocks are smoothed apart, their last values are
carried over a series with one row per block, and each bar adds its share of what was carried in.  The definitions
are those of the daily indicators.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.indicators import IndicatorParams


def long_series_indicators(bars: DataFrame, time: str, block: str = "day", params: IndicatorParams = IndicatorParams()) -> DataFrame:
    """Add rsi_14, macd and atr_14 to ``bars``, which has ticker, high, low and close and is unique per ticker and ``time``.

    ``block`` is a unit of ``date_trunc``.  A block is one task's unit of work and may hold some thousand bars: smoothing weights
    grow within it, to the 700th power of e at most.
    """
    fade = {"up": 1 - 1 / params.rsi_window, "down": 1 - 1 / params.rsi_window, "fast": 1 - 2 / (params.macd_fast + 1),
            "slow": 1 - 2 / (params.macd_slow + 1), "range": 1 - 1 / params.atr_window}
    keys = ["ticker", "block"]
    rows = bars.withColumn("block", F.date_trunc(block, time))
    series = Window.partitionBy("ticker").orderBy("block")  # one row for each block
    blocks = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max_by("close", time).alias("last_close")).select(
        *keys, (F.sum("n").over(series) - F.col("n")).alias("before"), F.lag("last_close").over(series).alias("close_before"))

    within = Window.partitionBy(*keys).orderBy(time)
    rows = rows.join(blocks, keys).withColumns({"k": F.row_number().over(within), "previous": F.coalesce(F.lag("close").over(within), "close_before")})
    rows = rows.withColumns({"place": F.col("before") + F.col("k"), "change": F.coalesce(F.col("close") - F.col("previous"), F.lit(0.0)),
                             "true_range": F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - F.col("previous")), F.abs(F.col("low") - F.col("previous")))})
    early = F.col("place") <= params.atr_window  # the first ranges count through their mean
    inputs = {"up": F.greatest("change", F.lit(0.0)), "down": F.greatest(-F.col("change"), F.lit(0.0)), "fast": F.col("close"), "slow": F.col("close"),
              "range": F.when(early, 0.0).otherwise(F.col("true_range"))}
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({name: (1 - r) * F.pow(F.lit(r), "k") * F.sum(inputs[name] * F.pow(F.lit(r), -F.col("k"))).over(so_far) for name, r in fade.items()})

    ends = rows.groupBy(*keys).agg(
        F.max("k").alias("n"), *[F.max_by(name, "k").alias(name) for name in fade],
        F.min(F.when(F.col("place") == 1, F.col("close"))).alias("first_close"), F.sum(F.when(early, F.col("true_range"))).alias("early_range"))

    def carried(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block").reset_index(drop=True)
        for name, r in fade.items():
            value = group["first_close"][0] if name in ("fast", "slow") else 0.0
            into = []
            for n, last in zip(group["n"], group[name]):
                into.append(value)
                value = value * r ** n + last
            group[f"{name}_in"] = into
        group["first_range"] = group["early_range"].sum() / params.atr_window
        return group[[*keys, *[f"{name}_in" for name in fade], "first_range"]]

    into = ends.groupBy("ticker").applyInPandas(carried, "ticker string, block timestamp, " + ", ".join(f"{name}_in double" for name in fade) + ", first_range double")
    smoothed = {name: F.col(name) + F.col(f"{name}_in") * F.pow(F.lit(r), "k") for name, r in fade.items()}
    atr = smoothed["range"] + F.col("first_range") * F.pow(F.lit(fade["range"]), F.col("place") - params.atr_window)
    known = lambda value, window: F.when(F.col("place") >= window, value)
    rsi: Column = F.when(smoothed["down"] == 0, 100.0).otherwise(100 - 100 / (1 + F.try_divide(smoothed["up"], smoothed["down"])))
    return rows.join(into, keys).select(*bars.columns, known(rsi, params.rsi_window).alias("rsi_14"),
                                        known(smoothed["fast"] - smoothed["slow"], params.macd_slow).alias("macd"),
                                        F.coalesce(known(atr, params.atr_window), F.lit(0.0)).alias("atr_14"))
