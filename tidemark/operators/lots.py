"""Sold shares matched to the purchases they came from, first in first out.

Laid end to end in order of time, bought shares form a line, and so do sold ones that had a purchase to come from.
A piece of the line lies in one purchase and one sale, so matching needs no loop over trades: only running sums
and the next boundary on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTITY = "decimal(38,9)"


def first_in_first_out(fills: DataFrame) -> DataFrame:
    """(ticker, buy_order, sell_order, quantity, buy_price, sell_price, pnl, hold_days) for every piece of the fills.

    ``fills`` has ticker, order_id, side (buy or sell), quantity above 0, price and filled_at.  Within a ticker, fills count in order of time;
    at the same time buys come first, then the smaller order_id.  A sale takes the oldest shares still held.  Shares never sold have
    no sell_order; shares sold while none were held have no buy_order, and later purchases do not make up for them.
    Quantities are exact to nine decimals.  One ticker's fills meet in one task.
    """
    q = F.col("quantity").cast(QUANTITY)
    buy = F.col("side") == "buy"
    so_far = Window.partitionBy("ticker").orderBy("filled_at", "side", "order_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: c.cast(QUANTITY)
    rows = (fills.where("quantity > 0").withColumn("bought", total(F.sum(F.when(buy, q).otherwise(0)).over(so_far)))
            .withColumn("sold", total(F.sum(F.when(buy, 0).otherwise(q)).over(so_far)))
            # sales beyond all purchases up to then had nothing to take
            .withColumn("short", total(F.greatest(F.lit(0), F.max(F.col("sold") - F.col("bought")).over(so_far)))))
    before = F.lag("short", 1, 0).over(Window.partitionBy("ticker").orderBy("filled_at", "side", "order_id"))
    rows = rows.withColumn("missing", total(F.col("short") - before)).withColumn(
        "end", F.when(buy, F.col("bought")).otherwise(total(F.col("sold") - F.col("short"))))

    side = F.struct("order_id", "price", "filled_at")
    ends = rows.where(buy | (total(q) > F.col("missing"))).groupBy("ticker", "end").agg(
        F.max(F.when(buy, side)).alias("b"), F.max(F.when(~buy, side)).alias("s"))
    line = Window.partitionBy("ticker").orderBy("end")
    onward = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = ends.select("ticker", total(F.col("end") - F.lag("end", 1, 0).over(line)).alias("quantity"),
                         F.first("b", ignorenulls=True).over(onward).alias("b"), F.first("s", ignorenulls=True).over(onward).alias("s"))
    nothing = F.lit(None).cast(pieces.schema["b"].dataType)
    uncovered = rows.where(~buy & (F.col("missing") > 0)).select("ticker", F.col("missing").alias("quantity"), nothing.alias("b"), side.alias("s"))
    quantity = F.col("quantity").cast("double")
    return pieces.unionByName(uncovered).select(
        "ticker", F.col("b.order_id").alias("buy_order"), F.col("s.order_id").alias("sell_order"), quantity.alias("quantity"),
        F.col("b.price").alias("buy_price"), F.col("s.price").alias("sell_price"), ((F.col("s.price") - F.col("b.price")) * quantity).alias("pnl"),
        F.datediff(F.to_date("s.filled_at"), F.to_date("b.filled_at")).alias("hold_days"))
