"""Replayed decisions, the liquidity screen, the checklist and a whole published night."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import nightly, readiness, replay, sentiment_release
from tidemark.plans.common import Tables
from tidemark.sources.landing import read_landing_lines, read_table


def test_positions_held_at_each_decision(spark):
    at = dt.datetime
    positions = spark.createDataFrame(
        [(at(2024, 1, 2, 21, 0, 1), "A"), (at(2024, 1, 2, 21, 0, 9), "B"), (at(2024, 1, 4, 21), "C"), (at(2024, 1, 4, 21), "C")],
        "snapshot_at TIMESTAMP, symbol STRING")
    decisions = spark.createDataFrame([("early", at(2024, 1, 2, 9)), ("between", at(2024, 1, 2, 21, 0, 5)), ("next", at(2024, 1, 4, 14)),
                                       ("late", at(2024, 1, 5, 14))], "id STRING, decided_at TIMESTAMP")
    got = {r.id: sorted(r.held) for r in replay.with_held(decisions, positions).collect()}
    assert got == {"early": [], "between": ["A"], "next": ["A", "B"], "late": ["C"]}


def test_replay_resolves_every_decision_once(spark, sf_dir):
    log = read_table(spark, sf_dir, "decision_log")
    rows = replay.decision_replay(spark, sf_dir).toPandas()
    assert sorted(rows["id"]) == sorted(r.id for r in log.select("id").collect())
    traded = rows["action"].isin(["BUY", "SELL"])
    assert traded.any() and rows.loc[traded, "reason"].isna().all() and (rows.loc[traded, "qty"] > 0).all()
    assert rows.loc[~traded, ["qty", "dollar_amount", "stop_loss_price"]].isna().all().all() and rows.loc[~traded, "reason"].notna().all()
    # the newest value of the first account before each decision, found by search
    equity = read_table(spark, sf_dir, "account_equity").dropna(subset=["portfolio_value"]).toPandas()
    equity = equity[equity["account_id"] == equity["account_id"].min()].sort_values(["snapshot_at", "portfolio_value"])
    when = {r.id: r.decided_at for r in log.select("id", "decided_at").toPandas().itertuples()}
    for row in rows.itertuples():
        known = equity[equity["snapshot_at"] <= when[row.id]]
        assert (row.portfolio_value != row.portfolio_value and known.empty) or row.portfolio_value == known["portfolio_value"].iloc[-1]


def test_market_caps_use_the_latest_landing(spark):
    day, at = dt.date(2024, 1, 2), dt.datetime
    rows = [("A", day, 5, at(2024, 1, 3)), ("A", day, 7, at(2024, 1, 4)), ("A", day, 6, at(2024, 1, 4)),
            ("B", day, 5, at(2024, 1, 3)), ("B", day, None, at(2024, 1, 4)), ("C", day, 0, at(2024, 1, 3)), (None, day, 9, at(2024, 1, 3))]
    landed = spark.createDataFrame(rows, "ticker STRING, date DATE, market_cap BIGINT, landed_at TIMESTAMP")
    assert [(r.ticker, r.market_cap) for r in nightly.market_caps(landed).collect()] == [("A", 7)]


def test_liquidity_screen_keeps_large_traded_companies(spark, odd_dir):
    loose = nightly.liquidity_screen(spark, odd_dir, "2024-06-03", min_avg_volume=0, min_market_cap=0).toPandas()
    volumes = nightly.build_price_bars(Tables(spark, odd_dir).bar_landing).filter("date <= '2024-06-03'").toPandas()
    assert len(loose)
    for row in loose.itertuples():
        last = volumes[volumes["ticker"] == row.ticker].sort_values("date").iloc[-1]
        assert abs(row.avg_volume_20d - last["volume"] / last["vol_ratio_20d"]) < 1e-3
        assert not 40 <= row.rsi_14 <= 60 and abs(row.price_change_5d) > 0.03
    floor = int(loose["market_cap"].median())
    strict = nightly.liquidity_screen(spark, odd_dir, "2024-06-03", min_avg_volume=0, min_market_cap=floor).toPandas()
    assert set(strict["ticker"]) == set(loose["ticker"][loose["market_cap"] > floor])


def test_checklist_has_every_criterion(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = {r.criterion: r for r in readiness.go_live_checklist(spark, folder).collect()}
        assert len(rows) == 8 and all(r.passed is False for r in rows.values() if r.value is None)
        closed = read_table(spark, folder, "decision_log").filter("action_taken = 'BUY' and exit_price is not null").toPandas()
        wins = closed["pnl"][closed["pnl"] > 0].sort_values()
        assert rows["closed_trades"].value == len(closed) and rows["closed_trades"].passed == (len(closed) >= 50)
        assert abs(rows["top2_share"].value - wins.iloc[-2:].sum() / wins.sum()) < 1e-9


def test_unreadable_lines_are_kept_apart(spark, tmp_path):
    # made-up landing file with one broken line and one value of the wrong type
    (tmp_path / "a.json").write_text('{"ticker": "A", "close": 1.5}\n{"ticker": "B", \n{"ticker": "C", "close": "much"}\n')
    lines = read_landing_lines(spark, str(tmp_path), "bar_landing")
    assert sorted((r.ticker or "", r.line is None) for r in lines.collect()) == [("", False), ("A", True), ("C", False)]


def test_sentiment_release(spark, sf_dir, tmp_path):
    labels = read_table(spark, sf_dir, "sentiment_labels")
    held_out = sentiment_release.labelled_texts(labels).filter("held_out and weight = 1")
    scorer = sentiment_release.release_model(labels, str(tmp_path / "model"))
    right = scorer.score(held_out, "headline").agg(F.avg((F.col("label") == F.col("sentiment_label")).cast("int"))).first()[0]
    assert right >= 0.9
    odd = spark.createDataFrame([("Acme wins  CONTRACT",), ("acme wins contract ",)], "text STRING")
    assert scorer.score(odd, "text").select("sentiment_label", "__confidence").distinct().count() == 1
