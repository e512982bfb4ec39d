"""The half-hourly position monitor over any stretch of time, as one job instead of one run after the other.

What a run finds in a position depends on what was known at its time, not on other runs; only a sale ends the
position's later runs.  So all runs are worked out together, and the first sale of each position cuts off the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import joined_text, keyword_score, phrase_hits
from tidemark.functions.timestamps import to_double
from tidemark.operators.asof import asof_latest
from tidemark.operators.broker import mid_price
from tidemark.operators.holdings import order_changes
from tidemark.operators.sentiment import ALARM_LEVEL
from tidemark.operators.verdicts import parse_exit_verdicts
from tidemark.plans.common import Tables
from tidemark.plans.nightly import first_news

NEWS_READ = 10  # newest articles since the purchase that a run looks at
SOLD = ["stop loss hit", "exit verdict"]


def run_times(calendar: DataFrame, positions: DataFrame) -> DataFrame:
    """Every full and half hour of the open sessions between the first and the last snapshot day."""
    span = positions.agg(F.to_date(F.min("snapshot_at")).alias("first"), F.to_date(F.max("snapshot_at")).alias("last"))
    sessions = calendar.where("is_open").join(F.broadcast(span), F.col("cal_date").between(F.col("first"), F.col("last")))
    begin, end = F.ceil(F.unix_timestamp("open_at") / 1800) * 1800, F.unix_timestamp("close_at")
    return sessions.where(begin <= end).select(F.explode(F.sequence(begin, end, F.lit(1800).cast("long"))).alias("s")).select(
        F.timestamp_seconds("s").alias("run_at"))


def positions_by_run(runs: DataFrame, positions: DataFrame) -> DataFrame:
    """(run_at, ticker, qty, current_price): holdings of the newest snapshot day known at each run.

    A day's snapshot counts from its first row on; a symbol's newest row up to the run is taken.
    """
    rows = positions.select(F.to_date("snapshot_at").alias("snapshot_day"), "snapshot_at", F.col("symbol").alias("ticker"),
                            *[F.coalesce(to_double(F.col(c)), F.lit(0.0)).alias(c) for c in ("qty", "current_price")])
    # both sides have a few rows for each day of the calendar
    days = rows.groupBy("snapshot_day").agg(F.min("snapshot_at").alias("first_at"))
    known = asof_latest(runs, days, [], F.col("run_at"), F.col("first_at"), ["snapshot_day"])
    held = known.join(rows, "snapshot_day").where("snapshot_at <= run_at")
    return held.groupBy("run_at", "ticker").agg(F.max(F.struct("snapshot_at", "qty", "current_price")).alias("p")).select(
        "run_at", "ticker", "p.qty", "p.current_price")


def with_newest_articles(held: DataFrame, news: DataFrame, count: int = NEWS_READ) -> DataFrame:
    """Add ``articles``: the newest ``count`` ones about the ticker up to run_at, newest first, as (published_at, alarming).

    Days are blocks: a ticker's articles are ranked within each day, and each day only hands its newest ones on to
    the days after it, so that a ticker with very many articles is spread over tasks.
    """
    score = keyword_score(phrase_hits(F.lower(joined_text(F.col("headline"), F.col("summary")))))
    rows = news.where("published_at is not null").select(
        "ticker", F.to_date("published_at").alias("day"), "published_at", "id", F.struct("published_at", (score < ALARM_LEVEL).alias("alarming")).alias("a"))
    order = Window.partitionBy("ticker", "day").orderBy("published_at", F.desc("id"))
    today = rows.select("ticker", "day", "published_at", F.row_number().over(order).alias("place"),
                        F.collect_list("a").over(order.rowsBetween(1 - count, 0)).alias("same_day"))
    last = today.groupBy("ticker", "day").agg(F.max_by("same_day", "place").alias("last"))
    before = Window.partitionBy("ticker").orderBy("day").rowsBetween(1 - count, 0)
    earlier = last.select("ticker", "day", F.flatten(F.collect_list("last").over(before)).alias("earlier"))
    out = asof_latest(held.withColumn("day", F.to_date("run_at")), today, ["ticker", "day"], F.col("run_at"), F.col("published_at"), ["same_day"],
                      right_order=[F.col("place")])
    out = asof_latest(out, earlier, ["ticker"], F.col("day"), F.col("day"), ["earlier"], strict=True)
    nothing = F.array().cast(earlier.schema["earlier"].dataType)
    both = F.concat(F.coalesce("earlier", nothing), F.coalesce("same_day", nothing))
    return out.withColumn("articles", F.slice(F.reverse(both), 1, count)).drop("day", "same_day", "earlier")


def monitored(tables: Tables, first=None, last=None, sold: DataFrame | None = None) -> DataFrame:
    """One row per run and position with its outcome, for runs from ``first`` to ``last`` (default: all).

    ``sold`` holds (ticker, entry_time) of positions sold before, which have no rows.
    """
    runs = run_times(tables.market_calendar, tables.broker_positions)
    if first is not None:
        runs = runs.where(F.col("run_at") >= F.lit(first).cast("timestamp"))
    if last is not None:
        runs = runs.where(F.col("run_at") <= F.lit(last).cast("timestamp"))
    held = positions_by_run(runs, tables.broker_positions)
    symbols = tables.broker_positions.select(F.col("symbol").alias("ticker")).distinct()

    for name, changes in order_changes(tables.broker_orders).items():
        held = asof_latest(held, changes.withColumnRenamed("value", name), ["ticker"], F.col("run_at"), F.col("since"), [name], right_order=[F.col("since")])
    held = held.withColumn("entry_time", F.timestamp_micros(F.col("entry_time").cast("long")))

    quotes = tables.quote_ticks.withColumnRenamed("symbol", "ticker").join(symbols, "ticker", "left_semi").select(
        "ticker", F.to_date("quoted_at").alias("day"), "quoted_at", "received_at", "ask_price", "bid_price",
        mid_price(F.col("ask_price"), F.col("bid_price")).alias("mid"))
    held = asof_latest(held.withColumn("day", F.to_date("run_at")), quotes, ["ticker", "day"], F.col("run_at"), F.greatest("quoted_at", "received_at"), ["mid"],
                       right_order=[F.col(c) for c in ("quoted_at", "received_at", "ask_price", "bid_price")]).drop("day")
    held = held.withColumn("current_price", F.when(F.col("mid") > 0, F.col("mid")).otherwise(F.col("current_price"))).drop("mid")

    held = with_newest_articles(held, first_news(tables.news_landing).join(symbols, "ticker", "left_semi"))
    reviews = parse_exit_verdicts(tables.model_responses).select("ticker", "response_id", "verdict", F.col("requested_at").alias("reviewed_at"))
    held = asof_latest(held, reviews, ["ticker"], F.col("run_at"), F.col("reviewed_at"), ["verdict", "reviewed_at"],
                       right_order=[F.col("reviewed_at"), F.col("response_id")])

    stopped = F.coalesce((F.col("stop_price") != 0) & (F.col("current_price") <= F.col("stop_price")), F.lit(False))
    alarms = F.size(F.filter("articles", lambda a: a["alarming"] & (a["published_at"] >= F.col("entry_time"))))
    alarms = F.when(stopped | F.col("entry_time").isNull(), 0).otherwise(alarms).cast("long")
    exit_now = (F.col("verdict") == "EXIT") & (F.col("reviewed_at") >= F.col("entry_time"))
    outcome = (F.when(stopped, SOLD[0]).when((F.col("alarming") > 0) & exit_now, SOLD[1])
               .when(F.col("alarming") > 0, "reviewed").otherwise("quiet"))
    found = held.withColumn("alarming", alarms).select("run_at", "ticker", "entry_time", "qty", "current_price", "alarming", outcome.alias("outcome"))
    if sold is not None:
        s = sold.select(F.col("ticker").alias("t"), F.col("entry_time").alias("e")).distinct()
        found = found.join(s, (F.col("ticker") == F.col("t")) & F.col("entry_time").eqNullSafe(F.col("e")), "left_anti")
    first_sale = F.min(F.when(F.col("outcome").isin(SOLD), F.col("run_at"))).over(Window.partitionBy("ticker", "entry_time"))
    return found.withColumn("sale", first_sale).where("sale is null or run_at <= sale").drop("sale")


def monitor_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every half-hourly run over the whole history found in each open position, and whether it sold."""
    return monitored(Tables(spark, tables_dir))
