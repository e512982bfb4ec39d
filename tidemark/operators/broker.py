"""Broker records: orders, position snapshots and quotes, from all-text vendor rows
to typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import parse_timestamp, to_double
from tidemark.operators.asof import asof_latest_blocked

ORDER_COLUMNS = ["id", "decision_id", "ticker", "side", "order_type", "status", "quantity",
                 "filled_price", "submitted_at", "filled_at"]


def latest_poll(orders: DataFrame) -> DataFrame:
    """One row per order id at its newest poll; rows without an id are kept as they are.

    A grouped ``max`` of a struct led by ``fetched_at`` (partial aggregation,
    no sort of the whole table); ties fall to the other columns.
    """
    cols = [c for c in orders.columns if c not in ("id", "fetched_at")]
    with_id = (orders.filter(F.col("id").isNotNull()).groupBy("id")
               .agg(F.max(F.struct("fetched_at", *cols)).alias("o"))
               .select("id", "o.*"))
    return with_id.unionByName(orders.filter(F.col("id").isNull()))


def typed_orders(orders: DataFrame) -> DataFrame:
    """Typed order rows (one per id at its newest poll) including the stop price.

    Rows without an id get a hash of all their values as id.
    """
    return _typed(latest_poll(orders).withColumn("id", F.coalesce("id", _row_hash(orders))))


def _row_hash(orders: DataFrame) -> Column:
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in orders.columns])), 256)


def _typed(orders: DataFrame) -> DataFrame:
    return orders.select(
        "id",
        F.lit(None).cast("string").alias("decision_id"),
        F.coalesce(F.col("symbol"), F.lit("")).alias("ticker"),
        "side",
        F.coalesce(F.nullif(F.col("order_type"), F.lit("")), F.col("type")).alias("order_type"),
        "status",
        to_double(F.col("qty")).alias("quantity"),
        to_double(F.col("filled_avg_price")).alias("filled_price"),
        parse_timestamp(F.col("submitted_at")).alias("submitted_at"),
        parse_timestamp(F.col("filled_at")).alias("filled_at"),
        to_double(F.col("filled_qty")).alias("filled_qty"),
        to_double(F.col("stop_price")).alias("stop_price"),
        "fetched_at")


def order_states(orders: DataFrame) -> DataFrame:
    """Every state that polls found an order in, typed, with the time ``known_until`` which it was the newest one.

    A state is known from its fetched_at; ``known_until`` is NULL for the last one.
    """
    cols = [c for c in orders.columns if c not in ("id", "fetched_at")]
    polls = (orders.withColumn("id", F.coalesce("id", _row_hash(orders))).groupBy("id", "fetched_at")
             .agg(F.max(F.struct(*cols)).alias("o")).select("id", "fetched_at", "o.*"))
    until = polls.select("id", "fetched_at", F.lead("fetched_at").over(Window.partitionBy("id").orderBy("fetched_at")).alias("known_until"))
    return _typed(polls).join(until, ["id", "fetched_at"])


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Trade rows from broker orders: one per id at its newest poll."""
    return typed_orders(orders).select(*ORDER_COLUMNS)


def filled_orders(orders: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` newest filled orders (a top-n list; ties by larger id), ranked from 1."""
    top = (normalize_orders(orders).filter(F.col("status") == "filled")
           .orderBy(F.col("submitted_at").desc_nulls_last(), F.col("id").desc()).limit(n))
    rank = F.row_number().over(Window.orderBy(F.col("submitted_at").desc_nulls_last(),
                                              F.col("id").desc()))
    return top.select(rank.cast("int").alias("rank"), "id", "ticker", "side", "order_type",
                      "quantity", "filled_price", "submitted_at", "filled_at")


def mid_price(ask: Column, bid: Column) -> Column:
    """Mid of ask and bid (NULL read as 0): both non-zero -> mean, else the non-zero one, else 0."""
    a = F.coalesce(ask, F.lit(0.0))
    b = F.coalesce(bid, F.lit(0.0))
    return (F.when((a != 0) & (b != 0), (a + b) / 2)
            .when(a != 0, a).when(b != 0, b).otherwise(F.lit(0.0))).cast("double")


def mid_quotes(quotes: DataFrame, at: str) -> DataFrame:
    """Per symbol: the latest quote known at ``at`` and its mid price.

    A quote is known when both quoted and received by ``at``; the latest is
    the greatest (quoted_at, received_at).  A grouped ``max`` of a struct, so
    a symbol with millions of ticks is reduced map-side before the shuffle.
    """
    t = F.lit(at).cast("timestamp")
    known = quotes.filter((F.col("quoted_at") <= t) & (F.col("received_at") <= t))
    best = known.groupBy("symbol").agg(
        F.max(F.struct("quoted_at", "received_at", "ask_price", "bid_price")).alias("q"))
    return best.select("symbol", F.col("q.quoted_at").alias("quoted_at"),
                       mid_price(F.col("q.ask_price"), F.col("q.bid_price")).alias("mid"))


def mid_at(events: DataFrame, quotes: DataFrame, key: str, time_col: str) -> DataFrame:
    """``events`` plus ``mid``: the mid price of the latest quote of the event's symbol
    known at the event's time (quoted and received by then).

    Quotes are unbounded per symbol, so the lookup runs on day blocks
    (see ``asof_latest_blocked``).
    """
    q = (quotes.withColumnRenamed("symbol", key)
         .withColumn("__usable", F.greatest("quoted_at", "received_at"))
         .withColumn("__mid", mid_price(F.col("ask_price"), F.col("bid_price"))))
    out = asof_latest_blocked(events, q, [key], time_col, "__usable", ["__mid"],
                              ["quoted_at", "received_at"])
    return out.withColumnRenamed("__mid", "mid")


def positions_at(positions: DataFrame, at: str) -> DataFrame:
    """The newest end-of-day snapshot known at ``at``: one row per symbol, numbers parsed
    (unreadable -> 0).

    A session's snapshot rows carry per-symbol times seconds apart, so the
    snapshot is every row of the latest snapshot day (rows taken after
    ``at`` excluded), each symbol at its newest row.
    """
    t = F.lit(at).cast("timestamp")
    known = positions.filter(F.col("snapshot_at") <= t).withColumn("__day", F.to_date("snapshot_at"))
    latest = known.agg(F.max("__day").alias("__day"))
    snap = known.join(latest, "__day")

    def num(c: str) -> Column:
        return F.coalesce(to_double(F.col(c)), F.lit(0.0))

    rows = snap.select("snapshot_at", F.col("symbol").alias("ticker"), num("qty").alias("qty"),
                       num("avg_entry_price").alias("avg_entry_price"),
                       num("current_price").alias("current_price"),
                       num("unrealized_pl").alias("unrealized_pl"),
                       num("market_value").alias("market_value"))
    newest = rows.groupBy("ticker").agg(F.max(F.struct(*[c for c in rows.columns if c != "ticker"]))
                                        .alias("r"))
    return newest.select(F.col("r.snapshot_at").alias("snapshot_at"), "ticker",
                         *[F.col(f"r.{c}").alias(c) for c in rows.columns
                           if c not in ("ticker", "snapshot_at")])


def position_state(positions: DataFrame, orders: DataFrame, at: str) -> DataFrame:
    """Open positions at ``at`` with their protective stop price and entry time.

    stop_price: the open (new/accepted) sell stop order of the symbol with
    the latest submitted_at; entry_time: filled_at of the newest filled buy.
    Orders count as known when polled at or before ``at``.
    """
    t = F.lit(at).cast("timestamp")
    known = typed_orders(orders.filter(F.col("fetched_at") <= t))
    stops = (known.filter(F.col("status").isin("new", "accepted") & (F.col("side") == "sell")
                          & (F.col("order_type") == "stop"))
             .groupBy("ticker")
             .agg(F.max(F.struct("submitted_at", "id", "stop_price")).alias("s"))
             .select("ticker", F.col("s.stop_price").alias("stop_price")))
    entries = (known.filter((F.col("status") == "filled") & (F.col("side") == "buy"))
               .groupBy("ticker")
               .agg(F.max(F.struct("filled_at", "id")).alias("e"))
               .select("ticker", F.col("e.filled_at").alias("entry_time")))
    return (positions_at(positions, at)
            .join(stops, "ticker", "left").join(entries, "ticker", "left")
            .select("ticker", "qty", "avg_entry_price", "current_price", "unrealized_pl",
                    "stop_price", "entry_time"))


def stop_hits(state: DataFrame) -> DataFrame:
    """Positions at or below their stop: sell now."""
    hit = (F.col("stop_price").isNotNull() & (F.col("stop_price") != 0)
           & (F.col("current_price") <= F.col("stop_price")))
    return state.filter(hit).select("ticker", "current_price", "stop_price",
                                    F.lit("SELL").alias("action"),
                                    F.lit("stop loss hit").alias("reason"))
