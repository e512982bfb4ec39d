"""Landing streams account for every row, whatever the batches and stops.  Rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from tidemark import schemas
from tidemark.streaming import landing

START = dt.datetime(2024, 6, 3, 22)


def landed_days(seed: int) -> list[list[tuple]]:
    """Bars by landing day, with repeats, revisions, exact copies and rows that break rules."""
    draw, days = random.Random(seed), []
    for day in range(6):
        at, rows = START + dt.timedelta(day), []
        for _ in range(25):
            ticker, date = draw.choice(["A", "B", "C", None]), (START + dt.timedelta(draw.randint(0, day))).date()
            rows.append((ticker, date, 1.0, 2.0, 1.0, draw.choice([1.5, 1.6, 0.0]), draw.choice([100, 200, None]), at + dt.timedelta(seconds=draw.randint(0, 9999))))
        days.append(rows + rows[:3])
    return days


def write_files(spark, days, folder, schema=schemas.BAR_LANDING, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(days, first):
        part = f"{folder}-{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.link(f"{part}/{name}", f"{folder}/{i:03}.parquet")
        os.utime(f"{folder}/{i:03}.parquet", (1_000_000 + i, 1_000_000 + i))


def plain_account(days):
    rows = [r for d in days for r in d]
    good = [r for r in rows if r[0] is not None and (r[6] or 0) > 0 and r[5] > 0]
    last = {}
    for r in good:
        last[r[:2]] = max(last.get(r[:2], r[7]), r[7])
    day = lambda r: r[7].date()
    landed, right = Counter(map(day, rows)), Counter(map(day, good))
    kept = Counter(at.date() for at in last.values())
    return {("bars", d): (landed[d], landed[d] - right[d], right[d] - kept[d], kept[d]) for d in landed}, last


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_every_row_is_accounted_for_after_a_stop(spark, tmp_path, monkeypatch, files_per_batch):
    days = landed_days(files_per_batch)
    write_files(spark, days, f"{tmp_path}/files")
    run = lambda: landing.ingest_source(spark, f"{tmp_path}/files", "bars", f"{tmp_path}/out", f"{tmp_path}/checkpoint", files_per_batch)
    written, publish = [], landing.publish

    def stops_once(rows, folder, *more):
        written.append(folder)
        if len(written) == 5:  # between two writes of the second batch
            raise OSError("storage is gone for a moment")
        return publish(rows, folder, *more)

    monkeypatch.setattr(landing, "publish", stops_once)
    with pytest.raises(Exception, match="storage is gone"):
        run()
    run()
    run()  # nothing new
    account, last = plain_account(days)
    got = {(r.source, r.landed_on): (r.landed, r.rejected, r.repeated, r.kept) for r in landing.landing_account(spark, f"{tmp_path}/out").collect()}
    assert got == account
    clean = landing.clean_rows(spark, f"{tmp_path}/out", "bars").collect()
    assert {(r.ticker, r.date): r.landed_at for r in clean} == last and len(clean) == len(last)
    rules = {tuple(r.rules) for r in landing.rejected_rows(spark, f"{tmp_path}/out", "bars").collect()}
    assert ("ticker_present",) in rules and ("positive_volume", "positive_close") in rules
