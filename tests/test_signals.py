"""Rule signal, agreement gate and pending-decision merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from tidemark.operators.signals import merge_pending, pending_decisions, quant_signal
from tidemark.operators.verdicts import agreement_gate

SIGNAL_SCHEMA = "ticker STRING, rsi_14 DOUBLE, macd DOUBLE, atr_14 DOUBLE, vol_ratio_20d DOUBLE, price_change_5d DOUBLE, tier STRING"


def _signals(spark, rows):
    df = spark.createDataFrame(rows, SIGNAL_SCHEMA)
    return {r.ticker: r for r in quant_signal(df).collect()}


def test_rule_order_and_confidence(spark):
    nan = float("nan")
    got = _signals(spark, [
        ("BH", 28.0, 0.05, 2.0, 2.0, 0.04, "tier1"),      # deep oversold, volume, macd up
        ("BL1", 37.0, 0.02, 1.0, 1.1, None, "tier1"),     # oversold, macd up
        ("BL2", 28.0, 0.05, 1.0, 1.2, None, "tier1"),     # deep oversold without volume
        ("SH", 72.0, -0.05, 2.0, 2.0, -0.04, "tier1"),
        ("SL", 63.0, -0.02, 1.0, 1.0, None, "tier1"),
        ("H1", 52.0, 0.01, 1.0, 1.0, None, "tier1"),
        ("H2", 37.0, -0.01, 1.0, 1.0, None, "tier1"),
        ("H3", 63.0, 0.01, 1.0, 1.0, None, "tier1"),
        ("N1", None, 0.01, 1.0, 1.0, None, "tier1"),
        ("N2", 30.0, None, 1.0, 1.0, None, "tier1"),
        ("NAN", nan, 0.5, 1.0, 2.0, None, "tier1"),
        ("VIA_CHG", 25.0, -0.5, 1.0, 1.6, 0.05, "tier1"),  # BUY HIGH through the 5-day move
        ("V0", 25.0, 0.5, 1.0, 0.0, None, "tier1"),        # zero ratio reads as 1.0 -> not HIGH
        ("VNULL", 25.0, 0.5, 1.0, None, None, "tier1"),
    ])
    assert (got["BH"].quant_action, got["BH"].quant_confidence, got["BH"].confidence_tier) == ("BUY", 0.85, "HIGH")
    assert (got["BL1"].quant_action, got["BL1"].quant_confidence) == ("BUY", 0.6)
    assert (got["BL2"].quant_action, got["BL2"].confidence_tier) == ("BUY", "LOW")
    assert (got["SH"].quant_action, got["SH"].quant_confidence) == ("SELL", 0.85)
    assert (got["SL"].quant_action, got["SL"].quant_confidence) == ("SELL", 0.6)
    for t in ("H1", "H2", "H3"):
        assert got[t].quant_action == "HOLD" and got[t].quant_confidence == 0.0
    for t in ("N1", "N2", "NAN"):
        assert got[t].quant_action == "HOLD"
        assert got[t].quant_reason == "RSI or MACD is missing"
    assert got["VIA_CHG"].confidence_tier == "HIGH"
    assert got["V0"].confidence_tier == "LOW" and got["VNULL"].confidence_tier == "LOW"
    assert got["BH"].quant_reason.startswith("Strong buy: RSI at 28.0 on 2.0 times the usual volume (MACD +0.0500)")


def test_gate_pairs(spark):
    rows = [("1", "BUY", "CONFIRM"), ("2", "BUY", "UNCERTAIN"), ("3", "SELL", "CONFIRM"),
            ("4", "BUY", "CONTRADICT"), ("5", "SELL", "UNCERTAIN"), ("6", "SELL", "CONTRADICT"),
            ("7", "BUY", "confirm"), ("8", "BUY", "MAYBE"), ("9", "BUY", None)]
    df = spark.createDataFrame(rows, "id STRING, quant_action STRING, verdict STRING")
    got = {r.id: r for r in agreement_gate(df).collect()}
    assert (got["1"].action, got["1"].size_modifier, got["1"].skip_reason) == ("BUY", 1.0, None)
    assert (got["2"].action, got["2"].size_modifier) == ("BUY", 0.6)
    assert (got["3"].action, got["3"].size_modifier) == ("SELL", 1.0)
    for i in "456789":
        assert got[i].action == "SKIP" and got[i].size_modifier == 0.0
    assert got["4"].skip_reason == "quant=BUY llm=CONTRADICT"
    assert got["7"].skip_reason == "quant=BUY llm=confirm"


def test_merge_pending_is_idempotent(spark):
    day = dt.date(2024, 12, 31)
    cols = "id STRING, decided_at TIMESTAMP, ticker STRING, tier STRING, quant_action STRING, quant_confidence DOUBLE, quant_reason STRING, action_taken STRING"
    existing = spark.createDataFrame([
        Row("a", dt.datetime(2024, 12, 31, 14), "AAA", "tier1", "BUY", 0.6, "r", "BUY"),
        Row("b", dt.datetime(2024, 12, 31, 14), "BBB", "tier1", "BUY", 0.6, "r", "PENDING"),
        Row("c", dt.datetime(2024, 12, 30, 14), "CCC", "tier1", "SELL", 0.6, "r", "PENDING"),
    ], cols)
    signals = spark.createDataFrame([
        Row("AAA", "tier1", "BUY", 0.85, "x"), Row("BBB", "tier2", "SELL", 0.6, "y"),
        Row("DDD", "tier3", "HOLD", 0.0, "z")],
        "ticker STRING, tier STRING, quant_action STRING, quant_confidence DOUBLE, quant_reason STRING")
    pending = pending_decisions(signals, day)
    once = merge_pending(existing, pending, day)
    rows = {(r.ticker, r.action_taken) for r in once.collect()}
    assert rows == {("AAA", "BUY"), ("BBB", "PENDING")}
    twice = merge_pending(once, pending, day)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
