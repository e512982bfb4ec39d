"""Technical indicators per ticker: RSI-14, MACD, ATR-14 and 20-day volume ratio.

RSI, MACD and ATR are recursive (exponential smoothing), which Spark window
functions cannot express, so each ticker's series is evaluated in one
vectorised pandas pass inside ``groupBy(ticker).applyInPandas``.  After the
(ticker, date) dedup a group holds at most one row per session, so its size
is bounded by the calendar (about 252 rows a year) however large the
universe or the landing grows; all the scale is in the number of tickers,
which Spark spreads over tasks.

Definitions (``n`` = window):

* ``rsi_14``: d = close - previous close (first row 0); up = max(d, 0),
  down = max(-d, 0); both smoothed with s = s_prev + (x - s_prev)/n seeded by
  the first value; rsi = 100 - 100/(1 + up/down), 100 when down = 0; NULL on
  the first n-1 rows.
* ``macd``: EMA12(close) - EMA26(close), alpha = 2/(span+1), seeded with the
  first close; NULL on the first 25 rows.
* ``atr_14``: true range TR = max(high-low, |high-prev close|, |low-prev
  close|), the first TR = high-low; 0.0 on the first n-1 rows, row n = mean of
  the first n TR, then (prev*(n-1) + TR)/n; all 0.0 under n rows.
* ``vol_ratio_20d``: volume / mean of the non-null volumes of this and up to
  19 earlier rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tidemark import schemas


@dataclass(frozen=True)
class IndicatorParams:
    rsi_window: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    atr_window: int = 14
    volume_window: int = 20


def _ema(x: pd.Series, alpha: float) -> pd.Series:
    """s_t = s_{t-1} + alpha*(x_t - s_{t-1}), s_0 = x_0."""
    return x.ewm(alpha=alpha, adjust=False).mean()


def rsi(close: pd.Series, window: int) -> pd.Series:
    diff = close.diff().fillna(0.0)
    up = _ema(diff.clip(lower=0.0), 1.0 / window)
    down = _ema((-diff).clip(lower=0.0), 1.0 / window)
    with np.errstate(divide="ignore", invalid="ignore"):
        value = 100.0 - 100.0 / (1.0 + up / down)
    value = value.where(down != 0.0, 100.0)
    value.iloc[: window - 1] = np.nan
    return value


def macd(close: pd.Series, fast: int, slow: int) -> pd.Series:
    line = _ema(close, 2.0 / (fast + 1)) - _ema(close, 2.0 / (slow + 1))
    line.iloc[: slow - 1] = np.nan
    return line


def atr(high: pd.Series, low: pd.Series, close: pd.Series, window: int) -> pd.Series:
    prev = close.shift(1)
    tr = pd.concat([high - low, (high - prev).abs(), (low - prev).abs()], axis=1).max(axis=1)
    tr.iloc[0] = high.iloc[0] - low.iloc[0]
    out = np.zeros(len(close))
    if len(close) >= window:
        seeded = tr.iloc[window - 1:].copy()
        seeded.iloc[0] = tr.iloc[:window].mean()
        out[window - 1:] = _ema(seeded, 1.0 / window).to_numpy()
    return pd.Series(out, index=close.index)


def volume_ratio(volume: pd.Series, window: int) -> pd.Series:
    vol = volume.astype("float64")
    mean = vol.rolling(window, min_periods=1).mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = vol / mean
    return ratio.replace([np.inf, -np.inf], np.nan)


def indicator_frame(pdf: pd.DataFrame, p: IndicatorParams = IndicatorParams()) -> pd.DataFrame:
    """All four indicators for one ticker's bars (any order; sorted here by date)."""
    pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
    close = pdf["close"].astype("float64")
    pdf["rsi_14"] = rsi(close, p.rsi_window)
    pdf["macd"] = macd(close, p.macd_fast, p.macd_slow)
    pdf["atr_14"] = atr(pdf["high"].astype("float64"), pdf["low"].astype("float64"),
                        close, p.atr_window)
    pdf["vol_ratio_20d"] = volume_ratio(pdf["volume"], p.volume_window)
    return pdf


def add_indicators(bars: DataFrame, params: IndicatorParams = IndicatorParams()) -> DataFrame:
    """Append the four indicator columns; ``bars`` must be unique per (ticker, date).

    The output stays hash-partitioned by ticker, so per-ticker windows that
    follow (momentum, latest row) need no further shuffle.
    """
    cols = ["ticker", "date", "open", "high", "low", "close", "volume"]
    out_cols = schemas.struct(schemas.PRICE_BARS).fieldNames()

    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        return indicator_frame(pdf, params)[out_cols]

    return bars.select(*cols).groupBy("ticker").applyInPandas(compute, schemas.PRICE_BARS)
