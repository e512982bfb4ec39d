"""What was held, protected and entered when, as series of changes that lookups over any stretch of time can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import to_double
from tidemark.operators.broker import order_states
from tidemark.operators.regimes import ruling_states


def order_changes(orders: DataFrame) -> dict[str, DataFrame]:
    """Changes (ticker, since, value) of each ticker's stop_price and entry_time, as polls of its orders made them known.

    The stop is that of the open sell stop order submitted last, the entry time that of the newest filled buy, in microseconds.
    """
    states = order_states(orders)
    stops = states.where("status in ('new', 'accepted') and side = 'sell' and order_type = 'stop'")
    buys = states.where("status = 'filled' and side = 'buy'")
    return {"stop_price": ruling_states(stops, "ticker", "fetched_at", "known_until", ["submitted_at", "id", "stop_price"], "stop_price"),
            "entry_time": ruling_states(buys, "ticker", "fetched_at", "known_until", ["filled_at", "id"], F.unix_micros("filled_at"))}


def open_spans(positions: DataFrame, orders: DataFrame) -> DataFrame:
    """(ticker, since, until, entry_time): when each position was held with a known entry and its price above its stop.

    ``until`` is excluded, and NULL for what still holds.  A day's snapshot replaces the one before from its first row on.
    There is a row for each change of a position, so the result grows with the broker's records only.
    """
    rows = positions.where("symbol is not null and snapshot_at is not null").groupBy(F.col("symbol").alias("ticker"), F.col("snapshot_at").alias("since")).agg(
        F.max(F.coalesce(to_double(F.col("current_price")), F.lit(0.0))).alias("price")).withColumn("day", F.to_date("since"))
    days = rows.groupBy("day").agg(F.min("since").alias("first_at"))
    days = days.select("day", F.lead("first_at").over(Window.orderBy("day")).alias("next_at"))  # one row for each day of the calendar
    by_time = Window.partitionBy("ticker").orderBy("since")
    held = rows.join(days, "day").select("ticker", "since", F.struct(F.least("next_at", F.lead("since").over(by_time)).alias("until"), "price").alias("held"))
    # values are wrapped, so that a change to NULL is told from no change
    changes = held
    for name, series in order_changes(orders).items():
        changes = changes.unionByName(series.select("ticker", "since", F.struct("value").alias(name)), allowMissingColumns=True)
    so_far = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = changes.select("ticker", "since", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("held", "stop_price", "entry_time")])
    spans = known.dropDuplicates(["ticker", "since"]).select(
        "ticker", "since", F.least("held.until", F.lead("since").over(by_time)).alias("until"), F.col("held.price").alias("price"),
        F.col("stop_price.value").alias("stop"), F.timestamp_micros(F.col("entry_time.value").cast("long")).alias("entry_time"))
    stopped = F.coalesce((F.col("stop") != 0) & (F.col("price") <= F.col("stop")), F.lit(False))
    return spans.where(F.col("price").isNotNull() & F.col("entry_time").isNotNull() & ~stopped & (F.col("until").isNull() | (F.col("since") < F.col("until")))).select(
        "ticker", "since", "until", "entry_time")
