"""Indicators worked out in blocks equal a plain loop over the whole series.  Prices are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest

from test_indicators import _close, row_by_row_indicators
from tidemark.operators.long_series import long_series_indicators
from tidemark.plans.intraday import MINUTE_BARS_SQL, minute_bars, minute_indicators
from tidemark.sources.landing import read_table

START = dt.datetime(2024, 3, 4, 9, 30)


def made_up_bars(seed: int) -> dict[str, list[tuple]]:
    """Series of many lengths; gaps make blocks of one bar up to hundreds."""
    draw, out = random.Random(seed), {}
    for ticker, n in {"LONG": 4000, "GAPS": 300, "YOUNG": 20, "NEW": 1, "FLAT": 60}.items():
        at, price, rows = START, 100.0, []
        for _ in range(n):
            at += dt.timedelta(minutes=1 if ticker == "LONG" or draw.random() < 0.7 else draw.choice([60, 1440, 5000]))
            price = 100.0 if ticker == "FLAT" else max(1.0, price + draw.gauss(0, 1))
            rows.append((ticker, at, price + draw.random(), price - draw.random(), price, "clash"))
        out[ticker] = rows
    return out


@pytest.mark.parametrize("block", ["hour", "day", "month"])
def test_blocks_equal_one_pass(spark, block):
    series = made_up_bars(5)
    bars = spark.createDataFrame([r for rows in series.values() for r in rows if block != "month" or r[0] != "LONG"],
                                 "ticker string, at timestamp, high double, low double, close double, note string")
    got = {(r.ticker, r.at): r for r in long_series_indicators(bars, "at", block).collect()}
    assert len(got) == bars.count()
    for ticker, rows in series.items():
        for row, (rsi, macd, atr, _) in zip(rows, row_by_row_indicators([(c, h, l, 1) for _, _, h, l, c, _ in rows])):
            if block != "month" or ticker != "LONG":
                r = got[ticker, row[1]]
                assert _close(r.rsi_14, rsi) and _close(r.atr_14, atr) and r.note == "clash", (row, r)
                assert (r.macd is None) == (macd is None) and abs((r.macd or 0) - (macd or 0)) < 1e-9, (row, r)
    assert long_series_indicators(bars.limit(0), "at", block).collect() == []


def test_minute_bars(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        with duckdb.connect() as db:
            db.execute(f"SET TimeZone = 'UTC'; CREATE VIEW quote_ticks AS SELECT * FROM '{folder}/quote_ticks.parquet'")
            expected = sorted(db.execute(MINUTE_BARS_SQL).fetchall())
        assert expected and sorted(map(tuple, minute_bars(read_table(spark, folder, "quote_ticks")).collect())) == expected
    assert minute_indicators(spark, odd_dir).count() == len(expected)
