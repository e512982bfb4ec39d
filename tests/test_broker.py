"""Broker records, verdict parsing, as-of lookups and exit reconciliation."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators.asof import asof_latest, asof_latest_blocked
from tidemark.operators.broker import mid_price, normalize_orders
from tidemark.operators.verdicts import parse_entry_verdicts, parse_exit_verdicts
from tidemark.plans.monitor import reconcile
from tidemark.schemas import BROKER_ORDERS, MODEL_RESPONSES

ORDER = dict(id=None, client_order_id="c", symbol=None, side="buy", type="market", order_type="market",
             qty="10", filled_qty="0", filled_avg_price=None, stop_price=None, status="new",
             time_in_force="day", submitted_at=None, filled_at=None, fetched_at=dt.datetime(2024, 1, 2, 20))


def _orders(spark, rows):
    cols = [f.split()[0] for f in BROKER_ORDERS.split(", ")]
    return spark.createDataFrame([tuple({**ORDER, **r}[c] for c in cols) for r in rows], BROKER_ORDERS)


def test_normalize_orders(spark):
    # order records made up for the test
    rows = [dict(id="o1", symbol="AAA", submitted_at="2024-01-02T15:00:00.123456789Z", status="new"),
            dict(id="o1", symbol="AAA", submitted_at="2024-01-02T15:00:00.123456789Z", status="filled",
                 filled_avg_price="412.37", filled_at="2024-01-02T15:00:01+00:00", filled_qty="10",
                 fetched_at=dt.datetime(2024, 1, 2, 21)),
            dict(id=None, symbol=None, qty="", submitted_at="not a time"),
            dict(id="o2", symbol="BBB", type="stop", order_type="", qty="2.5", filled_at="")]
    got = normalize_orders(_orders(spark, rows)).collect()
    by_id = {r.id: r for r in got}
    o1 = by_id["o1"]
    assert o1.status == "filled" and o1.filled_price == 412.37
    assert o1.submitted_at == dt.datetime(2024, 1, 2, 15, 0, 0, 123456)
    assert o1.filled_at == dt.datetime(2024, 1, 2, 15, 0, 1)
    assert by_id["o2"].order_type == "stop" and by_id["o2"].quantity == 2.5 and by_id["o2"].filled_at is None
    hashed = [r for r in got if r.id not in ("o1", "o2")]
    assert len(hashed) == 1 and hashed[0].ticker == "" and hashed[0].quantity is None
    assert hashed[0].submitted_at is None and len(hashed[0].id) == 64


def test_mid_price(spark):
    df = spark.createDataFrame([(10.0, 9.0), (10.0, 0.0), (0.0, 9.0), (None, None), (9.0, 10.0)],
                               "a DOUBLE, b DOUBLE")
    assert [r.m for r in df.select(mid_price(F.col("a"), F.col("b")).alias("m")).collect()] == \
        [9.5, 10.0, 9.0, 0.0, 9.5]


def _responses(spark, rows):
    return spark.createDataFrame(rows, MODEL_RESPONSES)


def test_parse_verdicts_and_fallbacks(spark):
    # reviewer responses made up for the test
    ok = '{"content":[{"type":"text","text":"hm"},{"type":"tool_use","name":"submit_verdict","input":{"verdict":"CONFIRM","confidence":0.8,"thesis":"t","risk_flags":["a","b"]}}]}'
    as_text = '{"content":[{"type":"tool_use","name":"submit_verdict","input":{"verdict":"confirm","confidence":"0.55","thesis":"t2","risk_flags":[]}}]}'
    wrong_tool = '{"content":[{"type":"tool_use","name":"other","input":{"verdict":"CONFIRM"}}]}'
    t = dt.datetime(2024, 1, 2, 14)
    resp = _responses(spark, [
        ("r1", "d1", "AAA", "entry", t, 200, ok),
        ("r0", "d1", "AAA", "entry", t - dt.timedelta(hours=1), 200, wrong_tool),
        ("r2", "d2", "BBB", "entry", t, 200, as_text),
        ("r3", "d3", "CCC", "entry", t, 500, ok),
        ("r4", "d4", "DDD", "entry", t, 200, '{"content": [{"type": "tool_u'),
        ("r5", "d5", "EEE", "entry", t, 200, wrong_tool),
        ("r6", None, "FFF", "exit", t, 200,
         '{"content":[{"type":"tool_use","name":"submit_exit_verdict","input":{"verdict":"EXIT","confidence":0.7,"reason":"bad news"}}]}'),
        ("r7", None, "GGG", "exit", t, 429, None)])
    decisions = spark.createDataFrame([(f"d{i}",) for i in range(1, 7)], "id STRING")
    got = {r.id: r for r in parse_entry_verdicts(decisions, resp).collect()}
    assert (got["d1"].verdict, got["d1"].confidence, got["d1"].risk_flags) == ("CONFIRM", 0.8, ["a", "b"])
    assert (got["d2"].verdict, got["d2"].confidence) == ("confirm", 0.55)
    for d in ("d3", "d4", "d5", "d6"):
        assert (got[d].verdict, got[d].confidence, got[d].thesis, got[d].risk_flags) == \
            ("UNCERTAIN", 0.0, "no verdict returned", [])
    exits = {r.response_id: r for r in parse_exit_verdicts(resp).collect()}
    assert set(exits) == {"r6", "r7"}
    assert (exits["r6"].verdict, exits["r6"].reason) == ("EXIT", "bad news")
    assert (exits["r7"].verdict, exits["r7"].confidence, exits["r7"].reason) == ("HOLD", 0.0, None)


def _brute_latest(left, right, strict):
    out = {}
    for lid, key, t in left:
        best = None
        for rkey, rt, order, value in right:
            if rkey == key and (rt < t if strict else rt <= t):
                if best is None or order > best[0]:
                    best = (order, value)
        out[lid] = best[1] if best else None
    return out


def test_asof_lookups_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    left = [(f"l{i}", f"K{rng.randrange(3)}", base + dt.timedelta(hours=rng.randrange(96)))
            for i in range(60)]
    right = [(f"K{rng.randrange(3)}", base + dt.timedelta(hours=rng.randrange(96)),
              rng.randrange(1000), float(i)) for i in range(200)]
    ldf = spark.createDataFrame(left, "lid STRING, k STRING, t TIMESTAMP")
    rdf = spark.createDataFrame(right, "k STRING, rt TIMESTAMP, o BIGINT, v DOUBLE")
    for strict in (False, True):
        want = _brute_latest(left, [(k, t, (t, o), v) for k, t, o, v in right], strict)
        got = asof_latest(ldf, rdf, ["k"], F.col("t"), F.col("rt"), ["v"], strict,
                          [F.col("rt"), F.col("o")]).collect()
        assert {r.lid: r.v for r in got} == want
    want = _brute_latest(left, [(k, t, (t, o), v) for k, t, o, v in right], False)
    got = asof_latest_blocked(ldf, rdf, ["k"], "t", "rt", ["v"], ["rt", "o"]).collect()
    assert {r.lid: r.v for r in got} == want


def test_reconcile_picks_latest_submitted_fill_after_entry(spark):
    t0 = dt.datetime(2024, 3, 1, 15)
    candidates = spark.createDataFrame(
        [("d1", "AAA", t0, 100.0), ("d2", "AAA", t0 + dt.timedelta(hours=1), 0.0), ("d3", "ZZZ", t0, 10.0)],
        "id STRING, ticker STRING, decided_at TIMESTAMP, entry_price DOUBLE")
    fills = [dict(id="f_before", symbol="AAA", side="sell", status="filled", order_type="market",
                  submitted_at="2024-03-01T14:00:00Z", filled_at="2024-03-01T14:00:01Z",
                  filled_avg_price="90", filled_qty="10"),
             dict(id="f1", symbol="AAA", side="sell", status="filled", order_type="stop",
                  submitted_at="2024-03-02T15:00:00Z", filled_at="2024-03-05T15:00:00Z",
                  filled_avg_price="95", filled_qty="10"),
             dict(id="f2", symbol="AAA", side="sell", status="filled", order_type="market",
                  submitted_at="2024-03-03T15:00:00Z", filled_at="2024-03-04T15:00:00Z",
                  filled_avg_price="110", filled_qty="10")]
    got = {r.id: r for r in reconcile(candidates, _orders(spark, fills)).collect()}
    assert set(got) == {"d1", "d2"}
    d1 = got["d1"]
    assert (d1.exit_price, d1.exit_reason, d1.pnl, d1.pnl_pct, d1.hold_days) == (110.0, "LLM_EXIT", 100.0, 0.1, 3)
    assert got["d2"].pnl_pct == 0.0 and got["d2"].exit_price == 110.0
