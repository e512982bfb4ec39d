"""Reports on closed trades, with results worked out by hand, and audits of written tables.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark import schemas
from tidemark.plans import audits, reports

# month, quant_action, verdict, prompt version, exit price, pnl, pnl_pct
TRADES = [
    (1, "BUY", "CONFIRM", "v1", 11.0, 100.0, 0.10), (1, "BUY", "CONFIRM", "v1", 9.0, -40.0, -0.05), (1, "BUY", "UNCERTAIN", "v2", 12.0, 20.0, 0.02),
    (1, "BUY", "CONFIRM", "v2", 12.0, 30.0, 0.03), (2, "BUY", "CONFIRM", "v2", 9.0, -30.0, -0.04), (2, "BUY", "CONFIRM", "v1", 10.0, None, None),
    (2, "BUY", "UNCERTAIN", "v1", 11.0, 10.0, 0.01), (3, "BUY", "CONFIRM", "v1", 11.0, 5.0, 0.01), (3, "BUY", "CONFIRM", "v1", None, None, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("reports")
    fields = schemas.struct(schemas.DECISION_LOG)
    rows = []
    for i, (month, action, verdict, version, exit_price, pnl, pct) in enumerate(TRADES):
        row = dict(id=f"d{i}", decided_at=dt.datetime(2024, month, 5 + i), ticker=f"T{i}", tier="tier1", quant_action=action, llm_verdict=verdict,
                   prompt_version=version, action_taken="BUY", entry_price=10.0, exit_price=exit_price, pnl=pnl, pnl_pct=pct)
        rows.append(tuple(row.get(f.name) for f in fields))
    skipped = dict(id="s", decided_at=dt.datetime(2024, 3, 9), ticker="S", action_taken="SKIP", exit_price=1.0, pnl=999.0)
    spark.createDataFrame([*rows, tuple(skipped.get(f.name) for f in fields)], fields).write.parquet(f"{path}/decision_log.parquet")
    return str(path)


def test_key_figures(spark, folder):
    assert [tuple(r) for r in reports.kpis(spark, folder).collect()] == [(8, 1, 62.5, 2.36, 1.14, 95.0)]
