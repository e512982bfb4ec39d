"""Indicators, momentum features and the bar pipeline against row-by-row definitions."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
from pyspark.sql import functions as F

from tidemark.operators.features import latest_features
from tidemark.operators.indicators import add_indicators
from tidemark.plans.nightly import build_price_bars
from tidemark.sources.landing import read_table

from table_checks import data_root


def row_by_row_indicators(rows):
    """Plain loops over one ticker's bars sorted by date: the stated definitions."""
    out = []
    up = down = ema_f = ema_s = 0.0
    trs, atr, vols = [], 0.0, []
    prev = None
    for i, (close, high, low, volume) in enumerate(rows):
        d = 0.0 if prev is None else close - prev
        u, dn = max(d, 0.0), max(-d, 0.0)
        if i == 0:
            up, down, ema_f, ema_s = u, dn, close, close
        else:
            up += (u - up) / 14
            down += (dn - down) / 14
            ema_f += (close - ema_f) * 2 / 13
            ema_s += (close - ema_s) * 2 / 27
        tr = high - low if prev is None else max(high - low, abs(high - prev), abs(low - prev))
        trs.append(tr)
        if i == 13:
            atr = sum(trs[:14]) / 14
        elif i > 13:
            atr = (atr * 13 + tr) / 14
        vols.append(volume)
        window = [v for v in vols[-20:] if v is not None]
        ratio = volume / (sum(window) / len(window)) if volume is not None and window and sum(window) else None
        rsi = None if i < 13 else (100.0 if down == 0 else 100 - 100 / (1 + up / down))
        macd = None if i < 25 else ema_f - ema_s
        out.append((rsi, macd, atr if i >= 13 else 0.0, ratio))
        prev = close
    return out


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_indicators_match_definitions(spark):
    bars = read_table(spark, os.path.join(data_root(), "sf0.001"), "bar_landing")
    deduped = bars.dropDuplicates(["ticker", "date"]).filter("ticker IS NOT NULL")
    got = add_indicators(deduped).toPandas()
    for ticker, grp in got.groupby("ticker"):
        grp = grp.sort_values("date")
        want = row_by_row_indicators([(r.close, r.high, r.low, None if pd.isna(r.volume) else r.volume)
                                     for r in grp.itertuples()])
        for (rsi, macd, atr, ratio), r in zip(want, grp.itertuples()):
            assert _close(r.rsi_14, rsi) and _close(r.macd, macd) and _close(r.atr_14, atr), ticker
            assert _close(r.vol_ratio_20d, ratio), ticker


def test_short_and_flat_series(spark):
    base = dt.date(2024, 1, 1)
    rows = [("SHORT", base + dt.timedelta(days=i), 10.0, 11.0, 9.0, 10.0 + i, 100) for i in range(5)]
    rows += [("FLAT", base + dt.timedelta(days=i), 5.0, 5.0, 5.0, 5.0, 100) for i in range(30)]
    df = spark.createDataFrame(rows, "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT")
    got = add_indicators(df).collect()
    short = [r for r in got if r.ticker == "SHORT"]
    assert all(r.atr_14 == 0.0 and r.rsi_14 is None and r.macd is None for r in short)
    flat = sorted((r for r in got if r.ticker == "FLAT"), key=lambda r: r.date)
    assert flat[-1].rsi_14 == 100.0 and flat[-1].macd == 0.0


def test_dedup_keeps_latest_landing_and_validates_after(spark):
    d = dt.date(2024, 1, 2)
    rows = [("AAA", d, 1.0, 2.0, 0.5, 1.5, 100, dt.datetime(2024, 1, 2, 23)),
            ("AAA", d, 1.0, 2.0, 0.5, 1.7, 200, dt.datetime(2024, 1, 3, 23)),   # revised copy
            ("AAA", d + dt.timedelta(days=1), 1.0, 2.0, 0.5, -1.0, 100, dt.datetime(2024, 1, 3, 23)),
            (None, d, 1.0, 2.0, 0.5, 1.0, 100, dt.datetime(2024, 1, 3, 23))]
    raw = spark.createDataFrame(rows, "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, landed_at TIMESTAMP")
    got = build_price_bars(raw).collect()
    assert [(r.ticker, r.close, r.volume) for r in got] == [("AAA", 1.7, 200)]


def test_latest_features_momentum(spark):
    base = dt.date(2024, 1, 1)
    rows = [("AAA", base + dt.timedelta(days=i), float(10 + i), None if i < 2 else 50.0) for i in range(12)]
    rows += [("BBB", base, 5.0, 40.0)]
    df = spark.createDataFrame(rows, "ticker STRING, date DATE, close DOUBLE, rsi_14 DOUBLE") \
        .withColumn("volume", F.lit(1).cast("bigint"))
    for c in ("macd", "atr_14", "vol_ratio_20d"):
        df = df.withColumn(c, F.lit(0.0))
    got = {r.ticker: r for r in latest_features(df, base + dt.timedelta(days=10)).collect()}
    a = got["AAA"]
    assert a.date == base + dt.timedelta(days=10)
    assert abs(a.price_change_5d - (20.0 - 15.0) / 15.0) < 1e-12
    assert got["BBB"].price_change_5d is None


def test_input_order_does_not_change_the_result(spark):
    bars = read_table(spark, os.path.join(data_root(), "odd"), "bar_landing")
    a = build_price_bars(bars)
    b = build_price_bars(bars.orderBy(F.rand(7)).repartition(5))

    def rows(df):
        return sorted((tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v
                             for v in r) for r in df.collect()), key=str)

    assert rows(a) == rows(b)
