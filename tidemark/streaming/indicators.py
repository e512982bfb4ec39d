"""Indicators kept current from a stream of new bars, with constant state per ticker.

The nightly batch job recomputes every indicator from the full history.
Here each ticker keeps only what the recurrences need (two RSI averages,
two EMAs, the ATR and its first ranges, the last close, the last 20 volumes
and a row count) in Spark's state store, keyed by ticker, so each new bar
costs O(1) and the state survives restarts through the checkpoint.  Bars
for a date at or before the ticker's newest processed date are ignored: a
late or repeated bar never rewrites state.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.indicators import IndicatorParams
from tidemark.sources.landing import stream_table
from tidemark.streaming.ingest import run_to_completion

OUTPUT_SCHEMA = ("ticker STRING, date DATE, rsi_14 DOUBLE, macd DOUBLE, atr_14 DOUBLE, "
                 "vol_ratio_20d DOUBLE")
STATE_SCHEMA = "last_date STRING, series STRING"
BAR_COLUMNS = ["arrived", "date", "high", "low", "close", "volume"]
NEW_SERIES = {"n": 0, "close": None, "up": [0.0, 0], "down": [0.0, 0], "fast": [None, 0], "slow": [None, 0],
              "first_ranges": [], "atr": [None, 0], "volumes": []}


def _smooth(average: list, x: float | None, alpha: float) -> None:
    """Move a [value, missing since] pair by one entry; the entry after a gap weighs more, by the gap's length."""
    value, missing = average
    if x is None:
        average[1] = missing + 1
    elif value is None:
        average[:] = [x, 0]
    else:
        old = (1 - alpha) ** (missing + 1)
        average[:] = [(old * value + alpha * x) / (old + alpha), 0]


def _step(series: dict, high: float | None, low: float | None, close: float | None, volume: float | None,
          p: IndicatorParams) -> tuple:
    """Advance one ticker's state by one bar and return the bar's RSI, MACD, ATR and volume ratio."""
    prev, n = series["close"], series["n"]
    diff = close - prev if close is not None and prev is not None else 0.0
    _smooth(series["up"], max(diff, 0.0), 1.0 / p.rsi_window)
    _smooth(series["down"], max(-diff, 0.0), 1.0 / p.rsi_window)
    _smooth(series["fast"], close, 2.0 / (p.macd_fast + 1))
    _smooth(series["slow"], close, 2.0 / (p.macd_slow + 1))

    spans = [high - low] if high is not None and low is not None else []
    spans += [abs(x - prev) for x in (high, low) if x is not None and prev is not None]
    true_range = max(spans, default=None)
    if n < p.atr_window:
        series["first_ranges"] += [] if true_range is None else [true_range]
        true_range = None
        if n == p.atr_window - 1 and series["first_ranges"]:
            series["atr"] = [sum(series["first_ranges"]) / len(series["first_ranges"]), 0]
            series["first_ranges"] = []
    else:
        _smooth(series["atr"], true_range, 1.0 / p.atr_window)

    series["volumes"] = (series["volumes"] + [volume])[-p.volume_window:]
    known = [v for v in series["volumes"] if v is not None]
    mean = sum(known) / len(known) if known else None
    up, down, fast, slow = (series[k][0] for k in ("up", "down", "fast", "slow"))
    series.update(n=n + 1, close=close)
    return (None if n < p.rsi_window - 1 else 100.0 if down == 0 else 100.0 - 100.0 / (1.0 + up / down),
            fast - slow if n >= p.macd_slow - 1 and fast is not None else None,
            series["atr"][0] if n >= p.atr_window - 1 else 0.0,
            volume / mean if volume is not None and mean else None)


def _updater(p: IndicatorParams):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_date, series = state.get if state.exists else (None, json.dumps(NEW_SERIES))
        series = json.loads(series)
        # a batch has few bars of a ticker, so plain lists cost less than operations on data frames
        bars = [bar for batch in batches for bar in zip(*(batch[c].tolist() for c in BAR_COLUMNS))]
        rows = []
        # arrival order: a bar older than what was already processed is ignored
        for _, date, *values in sorted(bars, key=itemgetter(0, 1)):
            if last_date is not None and str(date) <= last_date:
                continue
            last_date = str(date)
            high, low, close, volume = (None if math.isnan(x) else x for x in values)
            found = _step(series, high, low, close, volume, p)
            # an invalid bar counts in the series, as in the batch job, but is not written
            if (close or 0) > 0 and (volume or 0) > 0:
                rows.append((key[0], date, *found))
        state.update((last_date, json.dumps(series)))
        if rows:
            yield pd.DataFrame(rows, columns=["ticker", "date", "rsi_14", "macd", "atr_14", "vol_ratio_20d"])

    return update


def incremental_indicators(spark: SparkSession, landing_dir: str, sink_dir: str,
                           checkpoint: str, params: IndicatorParams = IndicatorParams(),
                           files_per_batch: int = 50) -> DataFrame:
    """Stream landed bars through the per-ticker state; return the newest row per ticker.

    Every processed valid bar is appended to the sink with its indicator values;
    the returned frame keeps each ticker's newest date.
    """
    bars = stream_table(spark, landing_dir, "bar_landing", max_files_per_trigger=files_per_batch)
    # times go over as numbers, which are cheaper to hand to Python; a missing one sorts last
    arrived = F.coalesce(F.unix_micros("landed_at"), F.lit(2**63 - 1)).alias("arrived")
    out = (bars.filter("ticker IS NOT NULL AND date IS NOT NULL")
           .select("ticker", arrived, "date", "high", "low", "close", F.col("volume").cast("double"))
           .groupBy("ticker")
           .applyInPandasWithState(_updater(params), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                   GroupStateTimeout.NoTimeout))
    run_to_completion(out, sink_dir, checkpoint)
    written = spark.read.parquet(sink_dir)
    return latest_rows(written)


def latest_rows(rows: DataFrame) -> DataFrame:
    """Newest row per ticker (grouped max of a struct led by the date)."""
    best = rows.groupBy("ticker").agg(F.max(F.struct("date", "rsi_14", "macd", "atr_14",
                                                     "vol_ratio_20d")).alias("r"))
    return best.select("ticker", "r.*")
