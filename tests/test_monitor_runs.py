"""The monitor over all runs equals a loop that does one run after the other.

Orders, positions, quotes, news and reviews are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from types import SimpleNamespace

import pytest

from tidemark import schemas
from tidemark.plans.monitor_runs import monitored

DAY = dt.datetime(2024, 3, 4)
MINUTE = dt.timedelta(minutes=1)
NEGATIVE = [("fraud scandal", True), ("recall", False), ("calm day", False)]
TICKERS = ["AAA", "BBB", "CCC", "DDD"]


def made_up_history(seed: int) -> dict[str, list[dict]]:
    draw = random.Random(seed)
    text = lambda t: t.strftime("%Y-%m-%dT%H:%M:%SZ")
    moment = lambda days=5: DAY + draw.randrange(days * 24 * 12) * 5 * MINUTE
    tables: dict[str, list[dict]] = {
        "market_calendar": [dict(cal_date=(DAY + dt.timedelta(d)).date(), is_open=d != 2, open_at=DAY + dt.timedelta(d, hours=9, minutes=10),
                                 close_at=DAY + dt.timedelta(d, hours=13), session="regular") for d in range(7)],
        "broker_positions": [], "broker_orders": [], "quote_ticks": [], "news_landing": [], "model_responses": []}
    for d in (0, 1, 3, 4):
        for k, ticker in enumerate(draw.sample(TICKERS, 3)):
            for copy in range(draw.randint(1, 2)):
                tables["broker_positions"].append(dict(snapshot_at=DAY + dt.timedelta(d, hours=draw.choice([10, 13]), seconds=k + 40 * copy), symbol=ticker,
                                                       qty=str(copy + 1), current_price=draw.choice(["50", "90", "n/a"])))
    for i in range(60):
        side, submitted = draw.choice(["buy", "sell"]), moment()
        for status in draw.sample(["new", "accepted", "filled", "canceled"], draw.randint(1, 3)):
            tables["broker_orders"].append(dict(
                id=f"o{i}" if i % 9 else None, symbol=draw.choice(TICKERS) if not i % 9 else TICKERS[i % 4], side=side, type="stop" if side == "sell" else "market", order_type="",
                status=status, submitted_at=text(submitted), filled_at=text(submitted) if status == "filled" else "", stop_price=draw.choice(["60", "0", "40", "x"]),
                fetched_at=submitted + draw.randrange(1, 500) * MINUTE))
    for _ in range(80):
        at = moment()
        tables["quote_ticks"].append(dict(symbol=draw.choice(TICKERS), quoted_at=at, received_at=at + draw.choice([0, 0, 45]) * MINUTE,
                                          ask_price=draw.choice([45.0, 80.0, None, 0.0]), bid_price=draw.choice([45.0, 70.0, 0.0])))
    for i in range(150):
        tables["news_landing"].append(dict(id=f"n{i}", ticker=draw.choice(TICKERS), published_at=moment(), headline=draw.choice(NEGATIVE)[0], summary=None, landed_at=moment()))
    for i in range(40):
        block = {"type": "tool_use", "name": "submit_exit_verdict", "input": {"verdict": draw.choice(["EXIT", "HOLD"]), "confidence": 0.5, "reason": "r"}}
        tables["model_responses"].append(dict(response_id=f"r{i:02}", ticker=draw.choice(TICKERS), review_kind="exit", requested_at=moment(), http_status=200,
                                              response_json=json.dumps({"content": [block]})))
    return tables


def number(text: str | None) -> float | None:
    return float(text) if text and text.replace(".", "").isdigit() else None


def plain_holdings(t: dict[str, list[dict]], run: dt.datetime):
    """Ticker, position, stop price and entry time of everything held at a time."""
    when = lambda x: dt.datetime.strptime(x, "%Y-%m-%dT%H:%M:%SZ") if x else None
    known = [p for p in t["broker_positions"] if p["snapshot_at"] <= run]
    newest = max((p["snapshot_at"].date() for p in known), default=None)
    held = {p["symbol"]: p for p in sorted(known, key=lambda p: p["snapshot_at"]) if p["snapshot_at"].date() == newest}
    orders: dict = {}
    for k, o in enumerate(sorted((o for o in t["broker_orders"] if o["fetched_at"] <= run), key=lambda o: o["fetched_at"])):
        orders[o["id"] or f"row {k}"] = o
    for ticker, position in held.items():
        mine = [(i, o) for i, o in orders.items() if o["symbol"] == ticker]
        stops = [(when(o["submitted_at"]), i, o) for i, o in mine if o["side"] == "sell" and o["status"] in ("new", "accepted")]
        stop = number(max(stops, key=lambda s: s[:2])[2]["stop_price"]) if stops else None
        entry = max((when(o["filled_at"]) for _, o in mine if o["side"] == "buy" and o["status"] == "filled"), default=None)
        yield ticker, position, stop, entry


def plain_runs(t: dict[str, list[dict]]) -> list[tuple]:
    rows, sold = [], set()
    days = [p["snapshot_at"].date() for p in t["broker_positions"]]
    runs = [DAY + k * 30 * MINUTE for k in range(7 * 48)]
    for run in runs:
        session = next(c for c in t["market_calendar"] if c["cal_date"] == run.date())
        if not (session["is_open"] and session["open_at"] <= run <= session["close_at"] and min(days) <= run.date() <= max(days)):
            continue
        for ticker, position, stop, entry in plain_holdings(t, run):
            if (ticker, entry) in sold:
                continue
            price = number(position["current_price"]) or 0.0
            quotes = [q for q in t["quote_ticks"] if q["symbol"] == ticker and max(q["quoted_at"], q["received_at"]) <= run]
            if quotes:
                q = max(quotes, key=lambda q: (q["quoted_at"], q["received_at"], q["ask_price"] is not None, q["ask_price"] or 0, q["bid_price"]))
                sides = [x for x in (q["ask_price"], q["bid_price"]) if x]
                if sides and q["quoted_at"].date() == run.date():
                    price = sum(sides) / len(sides)
            alarming, outcome = 0, "quiet"
            if stop and price <= stop:
                outcome = "stop loss hit"
            elif entry:
                articles = sorted((n for n in t["news_landing"] if n["ticker"] == ticker and entry <= n["published_at"] <= run), key=lambda n: n["id"])
                articles = sorted(articles, key=lambda n: n["published_at"], reverse=True)[:10]
                alarming = sum(dict(NEGATIVE)[n["headline"]] for n in articles)
                reviews = [r for r in t["model_responses"] if r["ticker"] == ticker and entry <= r["requested_at"] <= run]
                review = max(reviews, key=lambda r: (r["requested_at"], r["response_id"]), default=None)
                if alarming:
                    outcome = "exit verdict" if review and '"EXIT"' in review["response_json"] else "reviewed"
            rows.append((run, ticker, entry, number(position["qty"]), price, alarming, outcome))
            if outcome in ("stop loss hit", "exit verdict"):
                sold.add((ticker, entry))
    return rows


def as_tables(spark, history):
    def frame(name, rows):
        schema = schemas.struct(schemas.LANDED[name])
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)
    return SimpleNamespace(spark=spark, **{name: frame(name, rows) for name, rows in history.items()})


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_one_run_after_the_other(spark, seed):
    history = made_up_history(seed)
    expected = plain_runs(history)
    got = monitored(as_tables(spark, history)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    assert len({r[6] for r in expected}) >= 3
