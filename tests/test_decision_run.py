"""The decision jobs on the published table, the loss halt, and the values that they write."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_root, duck_rows
from tidemark.functions.timestamps import parse_timestamp
from tidemark.operators.sentiment import PandasScorer, add_sentiment
from tidemark.plans import execution, operations


def test_loss_halt_and_account_value(spark):
    at = lambda d, h: dt.datetime(2024, 5, d, h)
    equity = spark.createDataFrame([(1, at(1, 15), 1000.0, 1000.0), (1, at(2, 15), 970.0, 1000.0), (1, at(2, 16), 995.0, 1000.0), (2, at(3, 15), 5.0, 5.0)],
                                   "account_id long, snapshot_at timestamp, portfolio_value double, last_equity double")
    assert execution.account_state(equity, dt.date(2024, 5, 1)) == (1000.0, None)
    assert execution.account_state(equity, dt.date(2024, 5, 2)) == (995.0, "daily loss")
    assert execution.account_state(equity, dt.date(2024, 4, 1)) == (None, None)


def test_share_count_survives_rounding(spark):
    row = [("a", "T", dt.datetime(2024, 5, 1), "BUY", 33.335, round(33.335 * 7, 2) - 0.01, None)]
    decisions = spark.createDataFrame(row, "id string, ticker string, decided_at timestamp, action_taken string, entry_price double, position_size double, stop_loss_price double")
    assert [r.quantity for r in execution.trade_rows(decisions).collect()] == [7.0]


def test_missing_numbers_in_review_text(spark):
    row = spark.range(1).select(execution._fmt(F.lit(None).cast("double"), "%.2f"), execution._fmt(F.lit(1.5), "%.2f")).first()
    assert tuple(row) == ("unknown", "1.50")


def test_only_full_dates_are_read_as_times(spark):
    texts = ["2024-03-01", "2024-03-01 10:00:00", "2024-03-01T10:00:00.123456789Z", "2024", "12:30", "n/a", "", None, "2024-13-01"]
    got = [r[0] for r in spark.createDataFrame(list(enumerate(texts)), "k int, t string").orderBy("k").select(parse_timestamp(F.col("t")).isNotNull()).collect()]
    assert got == [True] * 3 + [False] * 6


def test_batch_scorer_signs_scores_and_survives_failures(spark):
    news = spark.createDataFrame([("1", "bad day", None), ("2", "", "")], "id string, headline string, summary string")
    scorer = lambda texts: pd.DataFrame({"label": ["Negative"] * len(texts), "confidence": [0.9] * len(texts)})
    assert {r.id: r.sentiment_score for r in add_sentiment(news, PandasScorer(scorer)).collect()} == {"1": -0.9, "2": None}

    def failing(texts):
        raise ValueError("no model")

    assert [r.sentiment_score for r in add_sentiment(news, PandasScorer(failing)).collect()] == [None, None]


def test_missing_runs_equal_sql(spark, sf_dir):
    assert_same_rows(operations.missing_runs(spark, sf_dir), duck_rows(sf_dir, operations.MISSING_RUNS_SQL))


def test_fill_quality_has_a_row_for_each_executed_decision(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = operations.fill_quality(spark, folder).collect()
    executed = duck_rows(folder, "SELECT id FROM decision_log WHERE action_taken IN ('BUY', 'SELL') AND entry_price > 0")
    assert sorted(r.id for r in rows) == sorted(e[0] for e in executed)
    filled = [r for r in rows if r.filled_price is not None]
    assert filled and all(abs(r.slippage) < 0.5 for r in filled)
    for r in filled:
        assert abs(r.slippage * (1 if r.action_taken == "BUY" else -1) - (r.filled_price / r.entry_price - 1)) < 1e-9
