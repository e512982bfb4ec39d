"""Streaming jobs on small landing folders built by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tidemark.schemas import  NEWS_LANDING


def _land(spark, rows, ddl, folder, name):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(path)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    return os.path.join(path, files[0])


def _landing_dir(spark, batches, ddl):
    """One parquet file per batch, in a flat folder, oldest first."""
    root = tempfile.mkdtemp(prefix="landing-")
    flat = os.path.join(root, "files")
    os.makedirs(flat)
    for i, rows in enumerate(batches):
        src = _land(spark, rows, ddl, root, f"b{i}")
        target = os.path.join(flat, f"{i:04d}.parquet")
        os.link(src, target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return root, flat


def test_incremental_indicators_equal_batch_recompute(spark):
    import random

    from tidemark.operators.indicators import add_indicators
    from tidemark.operators.quality import BAR_RULES, expect
    from tidemark.schemas import BAR_LANDING
    from tidemark.streaming.indicators import incremental_indicators, latest_rows

    rng = random.Random(5)
    start = dt.date(2024, 1, 1)
    rows = []
    for ticker in ("AAA", "BBB", "CCC"):
        close = 50.0
        for i in range(45):
            close = max(1.0, close * (1 + rng.uniform(-0.03, 0.03)))
            d = start + dt.timedelta(days=i)
            vol = None if i == 7 else rng.randrange(1000, 5000)
            # CCC lacks some prices, and its newest bar has no trades
            gap = ticker == "CCC"
            rows.append((ticker, d, close, None if gap and i in (5, 20, 31) else close * 1.01, close * 0.98,
                         None if gap and i in (9, 30, 31, 40) else close, 0 if gap and i == 44 else vol,
                         dt.datetime.combine(d, dt.time(23))))
    ordered = sorted(rows, key=lambda r: r[-1])
    batches = [ordered[j:j + 30] for j in range(0, len(ordered), 30)]
    root, files = _landing_dir(spark, batches, BAR_LANDING)
    streamed = {r.ticker: r for r in incremental_indicators(
        spark, files, os.path.join(root, "out"), os.path.join(root, "ckpt"), files_per_batch=1).collect()}
    batch = spark.createDataFrame(rows, BAR_LANDING).drop("landed_at")
    want = {r.ticker: r for r in latest_rows(expect(add_indicators(batch), BAR_RULES)).collect()}
    assert set(streamed) == set(want) == {"AAA", "BBB", "CCC"}
    for t, w in want.items():
        s = streamed[t]
        assert s.date == w.date
        for c in ("rsi_14", "macd", "atr_14", "vol_ratio_20d"):
            assert abs(getattr(s, c) - getattr(w, c)) < 1e-9, (t, c)


def test_incremental_indicators_with_repeats_and_missing_values(spark):
    from tidemark.schemas import BAR_LANDING
    from tidemark.streaming.indicators import incremental_indicators

    day, landed = (lambda n: dt.date(2024, 1, n)), (lambda n: dt.datetime(2024, 1, n, 23))

    def bar(ticker, date, volume, at, close=10.0):
        return (ticker, date, None, 11.0, 9.0, close, volume, at)

    batches = [[bar("AAA", day(2), 300, None), bar("AAA", day(1), 900, landed(2)), bar("AAA", day(1), 100, landed(1)),
                bar("AAA", None, 700, landed(1)), bar(None, day(1), 700, landed(1)), bar("BBB", None, 700, landed(1)),
                bar("CCC", day(1), 100, landed(1)), bar("CCC", day(1), 100, landed(1))],
               [bar("AAA", day(2), 900, landed(3)), bar("CCC", day(3), 100, landed(3), None), bar("CCC", day(4), None, landed(4)),
                bar("DDD", day(3), 0, landed(3))]]
    root, files = _landing_dir(spark, batches, BAR_LANDING)
    out = incremental_indicators(spark, files, os.path.join(root, "out"), os.path.join(root, "ckpt"), files_per_batch=1)
    # the first arrival of a date counts, and a bar without landing time comes last
    assert sorted(map(tuple, out.collect())) == [("AAA", day(2), None, None, 0.0, 1.5), ("CCC", day(1), None, None, 0.0, 1.0)]


def test_incremental_indicators_hand_over_only_what_they_use(spark, monkeypatch, tmp_path):
    from tidemark.streaming import indicators

    streams = []
    monkeypatch.setattr(indicators, "run_to_completion", lambda stream, *_: streams.append(stream))
    spark.createDataFrame([], indicators.OUTPUT_SCHEMA).write.parquet(f"{tmp_path}/out")
    os.makedirs(f"{tmp_path}/files")
    indicators.incremental_indicators(spark, f"{tmp_path}/files", f"{tmp_path}/out", f"{tmp_path}/ckpt")
    handed = streams[0]._jdf.queryExecution().analyzed().children().head().schema().simpleString()
    # turning times into pandas values takes longer than all other columns of a small group
    assert "ticker:string" in handed and "timestamp" not in handed and "open" not in handed
