"""Sizing, pre-trade checks (snapshot and sequential) and the loss halt."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators.risk import RiskParams, loss_halt, position_size, pre_trade, sequential_pre_trade


def _size(spark, rows):
    df = spark.createDataFrame(rows, "id STRING, pv DOUBLE, price DOUBLE, atr DOUBLE, m DOUBLE, tier STRING")
    out = position_size(df, F.col("pv"), F.col("price"), F.col("atr"), F.col("m"), F.col("tier"))
    return {r.id: r for r in out.collect()}


def test_position_size_examples(spark):
    got = _size(spark, [
        ("base", 100000.0, 150.0, 3.0, 1.0, "tier1"),
        ("tier2", 100000.0, 150.0, 3.0, 1.0, "tier2"),
        ("tier3", 100000.0, 150.0, 3.0, 0.6, "tier3"),
        ("zero_price", 100000.0, 0.0, 3.0, 1.0, "tier1"),
        ("low_atr", 100000.0, 100.0, 1.0, 1.0, "tier1"),
        ("high_atr", 100000.0, 100.0, 50.0, 1.0, "tier1"),
        ("no_atr", 100000.0, 100.0, None, 1.0, "other"),
    ])
    assert got["base"].stop_loss_price == 144.0
    assert got["base"].qty == 13 and got["base"].dollar_amount == 1950.0
    assert got["tier2"].qty == int(2000 * 0.6 // 150)
    assert got["tier3"].qty == int(2000 * 0.6 * 0.4 // 150)
    assert got["zero_price"].qty == 0
    assert got["low_atr"].qty == 20           # base binds: 2000 / 100
    assert got["high_atr"].qty == 10          # volatility binds: 500 / (50/100) = 1000
    assert got["no_atr"].stop_loss_price is None and got["no_atr"].qty == 20


def _sized(spark, rows):
    return spark.createDataFrame(
        rows, "id STRING, ticker STRING, decided_at TIMESTAMP, qty BIGINT, price DOUBLE")


def test_pre_trade_rules(spark):
    t = dt.datetime(2024, 1, 2, 15)
    sized = _sized(spark, [("ok", "AAA", t, 10, 100.0), ("held", "HLD", t, 10, 100.0),
                           ("zero", "ZZZ", t, 0, 100.0), ("big", "BIG", t, 300, 150.0)])
    held = spark.createDataFrame([("HLD",)], "ticker STRING")
    got = {r.id: r for r in pre_trade(sized, held, F.lit(100000.0)).collect()}
    assert got["ok"].allowed and got["ok"].reason is None
    assert got["held"].reason == "already holding HLD"
    assert got["zero"].reason == "qty is zero"
    assert got["big"].reason == "position too large"
    many = spark.createDataFrame([(f"T{i}",) for i in range(10)], "ticker STRING")
    full = {r.id: r for r in pre_trade(sized, many, F.lit(100000.0)).collect()}
    assert full["ok"].reason == "max positions reached"
    assert full["zero"].reason == "qty is zero"


def _sequential_row_by_row(rows, held, pv, p=RiskParams()):
    """Row-by-row statement of the sequential rule (the definition the operator must meet)."""
    count, taken, out = len(held), set(held), {}
    for rid, ticker, at, qty, price in sorted(rows, key=lambda r: (r[2], r[0])):
        if qty <= 0:
            reason = "qty is zero"
        elif count >= p.max_positions:
            reason = "max positions reached"
        elif ticker in taken:
            reason = f"already holding {ticker}"
        elif qty * price / pv > p.max_position_share:
            reason = "position too large"
        else:
            reason = None
            count += 1
            taken.add(ticker)
        out[rid] = reason
    return out


def test_sequential_matches_row_by_row(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 2, 14)
    for trial in range(3):
        rows = []
        for i in range(40):
            rows.append((f"d{trial}-{i:02d}", f"T{rng.randrange(12)}",
                         base + dt.timedelta(minutes=rng.randrange(30)),
                         rng.choice([0, 5, 10, 20, 400]), rng.choice([50.0, 100.0, 150.0])))
        held = [f"T{i}" for i in rng.sample(range(12), trial * 3)]
        want = _sequential_row_by_row(rows, held, 100000.0)
        got = sequential_pre_trade(_sized(spark, rows),
                                   spark.createDataFrame([(h,) for h in held], "ticker STRING"),
                                   F.lit(100000.0))
        assert {r.id: r.reason for r in got.collect()} == want


def test_loss_halt_examples(spark):
    rows = [(1, dt.datetime(2024, 1, 2, 10), 100000.0, 100000.0, 0.0),
            (1, dt.datetime(2024, 1, 2, 11), 99000.0, 100000.0, 0.0),
            (1, dt.datetime(2024, 1, 2, 12), 97900.0, 100000.0, 0.0),
            (2, dt.datetime(2024, 1, 2, 10), 100000.0, 100000.0, 0.0),
            (2, dt.datetime(2024, 1, 3, 10), 89500.0, 90000.0, 0.0),
            (3, dt.datetime(2024, 1, 3, 10), 50.0, 0.0, 0.0),
            (3, dt.datetime(2024, 1, 3, 11), None, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "account_id BIGINT, snapshot_at TIMESTAMP, portfolio_value DOUBLE, last_equity DOUBLE, cash DOUBLE")
    got = {(r.account_id, r.snapshot_at.hour, r.snapshot_at.day): r for r in loss_halt(df).collect()}
    assert len(got) == 6
    assert not got[(1, 11, 2)].halted
    assert got[(1, 12, 2)].reason == "daily loss"
    assert got[(2, 10, 3)].reason == "drawdown"
    assert got[(3, 10, 3)].daily == 0.0 and not got[(3, 10, 3)].halted
