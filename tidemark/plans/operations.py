"""Watching the daily jobs themselves: sessions without data, and how well orders were filled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import parse_timestamp, to_double
from tidemark.operators.broker import normalize_orders
from tidemark.operators.lots import first_in_first_out
from tidemark.plans.common import Tables

# Landed tables whose days show that their job ran, with the column that dates a row.
DATED_SOURCES = {"bars": ("bar_landing", "date"), "news": ("news_landing", "published_at"), "filings": ("filing_feed", "fetched_at"),
                 "decisions": ("decision_log", "decided_at"), "positions": ("broker_positions", "snapshot_at"),
                 "equity": ("account_equity", "snapshot_at")}


def missing_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of each source: runs of exchange sessions in a row for which it has no data.

    Sessions count from a source's own first date to the newest date of any source.
    """
    tables = Tables(spark, tables_dir)
    dates = reduce(DataFrame.unionByName, [
        getattr(tables, table).select(F.lit(source).alias("source"), F.to_date(column).alias("date")).where("date is not null").distinct()
        for source, (table, column) in DATED_SOURCES.items()])
    sessions = tables.market_calendar.where("is_open").select(F.col("cal_date").alias("date"))
    spans = dates.groupBy("source").agg(F.min("date").alias("first"))
    newest = dates.agg(F.max("date")).first()[0]
    # a few hundred sessions for each of the six sources
    looked_at = spans.join(sessions, (F.col("date") >= F.col("first")) & (F.col("date") <= F.lit(newest)))
    order = Window.partitionBy("source").orderBy("date")
    numbered = looked_at.withColumns({"place": F.row_number().over(order), "last": F.max("date").over(Window.partitionBy("source"))})
    empty = numbered.join(dates, ["source", "date"], "left_anti")
    return (empty.withColumn("gap", F.col("place") - F.row_number().over(order)).groupBy("source", "gap")
            .agg(F.min("date").alias("first_session"), F.max("date").alias("last_session"), F.count("*").alias("sessions"), F.first("last").alias("last"))
            .select("source", "first_session", "last_session", "sessions", (F.col("last_session") == F.col("last")).alias("ongoing")))


def decision_orders(tables: Tables, minutes: int = 5) -> DataFrame:
    """Executed decisions with the market order ``o`` that carried them out: the first one of the same ticker and side
    submitted within ``minutes`` of the decision; NULL if there is none."""
    decisions = tables.decision_log.where("action_taken in ('BUY', 'SELL') and entry_price > 0").select(
        "id", "ticker", "action_taken", "entry_price", "decided_at", F.lower("action_taken").alias("side"))
    reach = F.expr(f"interval {minutes} minutes")
    orders = normalize_orders(tables.broker_orders).where("order_type = 'market' and submitted_at is not null").select(
        "ticker", "side", F.struct("submitted_at", F.col("filled_price").isNull().alias("unfilled"), "id", "status", "filled_price", "filled_at").alias("o"))
    # orders meet only the decisions of their own day or the one before, whatever a ticker's history
    orders = orders.withColumn("day", F.to_date("o.submitted_at"))
    days = F.array_distinct(F.array(F.to_date("decided_at"), F.to_date(F.col("decided_at") + reach)))
    within = F.col("o.submitted_at").between(F.col("decided_at"), F.col("decided_at") + reach)
    first = (decisions.withColumn("day", F.explode(days)).join(orders, ["ticker", "side", "day"]).where(within)
             .groupBy("id").agg(F.min("o").alias("o")))
    return decisions.join(first, "id", "left")


def fill_quality(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Executed decisions with their order's slippage and time to fill; slippage above 0 is worse than the price decided on."""
    slippage = F.try_divide(F.col("o.filled_price") - F.col("entry_price"), F.col("entry_price"))
    return decision_orders(Tables(spark, tables_dir), minutes).select(
        "id", "ticker", "action_taken", "entry_price", F.col("o.status").alias("order_status"), F.col("o.filled_price").alias("filled_price"),
        F.when(F.col("action_taken") == "BUY", slippage).otherwise(-slippage).alias("slippage"),
        ((F.unix_micros("o.filled_at") - F.unix_micros("o.submitted_at")) / 1e6).alias("fill_seconds"))


MISSING_RUNS_SQL = """
WITH dates AS (
  SELECT 'bars' AS source, date AS d FROM bar_landing UNION SELECT 'news', CAST(published_at AS DATE) FROM news_landing
  UNION SELECT 'filings', CAST(fetched_at AS DATE) FROM filing_feed UNION SELECT 'decisions', CAST(decided_at AS DATE) FROM decision_log
  UNION SELECT 'positions', CAST(snapshot_at AS DATE) FROM broker_positions UNION SELECT 'equity', CAST(snapshot_at AS DATE) FROM account_equity),
looked AS (
  SELECT s.source, c.cal_date AS d, row_number() OVER (PARTITION BY s.source ORDER BY c.cal_date) AS n,
         max(c.cal_date) OVER (PARTITION BY s.source) AS last
  FROM (SELECT source, min(d) AS first FROM dates GROUP BY 1) s
  JOIN market_calendar c ON c.is_open AND c.cal_date BETWEEN s.first AND (SELECT max(d) FROM dates)),
gaps AS (SELECT *, n - row_number() OVER (PARTITION BY source ORDER BY d) AS g FROM looked
         WHERE (source, d) NOT IN (SELECT source, d FROM dates WHERE d IS NOT NULL))
SELECT source, min(d), max(d), count(*), max(d) = max(last) FROM gaps GROUP BY source, g
"""


def realized_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold shares matched to their purchases first in first out, with profit, and what is still open."""
    orders = Tables(spark, tables_dir).broker_orders
    filled, cols = to_double(F.col("filled_qty")), ["symbol", "side", "filled_avg_price", "filled_at"]
    newest = (orders.withColumn("quantity", filled).groupBy("client_order_id").agg(F.max(F.struct("fetched_at", "quantity", *cols)).alias("o"))
              .select("client_order_id", "o.*").where("quantity > 0"))
    return first_in_first_out(newest.select(
        F.col("symbol").alias("ticker"), F.col("client_order_id").alias("order_id"), "side", "quantity",
        to_double(F.col("filled_avg_price")).alias("price"), F.coalesce(parse_timestamp(F.col("filled_at")), F.col("fetched_at")).alias("filled_at")))
