"""As-of lookups: for each left row, the latest right row of the same key at or before
(or strictly before) the left row's time.

Spark has no as-of join; a range join (key equality plus ``right.t <= left.t``)
would emit every earlier right row per left row.  Instead both sides are
merged into one per-key timeline and a running maximum of the right rows
(ordered by their "latest" key) carries the latest right row forward: one shuffle by key, one sort, linear
work.

``asof_latest`` keeps a whole key in one window partition, which is right
when the right side is bounded per key by the calendar (daily bars,
daily snapshots).  ``asof_latest_blocked`` splits each key's timeline into
day blocks and carries the previous blocks' latest value through a
per-(key, day) summary, so a key with unbounded intraday rows (quote ticks)
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _timeline(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: Column,
              right_time: Column, right_order: Sequence[Column], values: Sequence[str],
              strict: bool) -> DataFrame:
    # At equal times a strict lookup must not see the right row, so the
    # left row sorts first (kind 0); otherwise it sorts after it (kind 2).
    left_kind = 0 if strict else 2
    lcols = left.columns
    lpart = left.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                        left_time.alias("__t"), F.lit(left_kind).alias("__kind"),
                        F.struct(*[F.col(c) for c in lcols]).alias("__l"),
                        F.lit(None).alias("__r"))
    rstruct = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(right_order)],
                       *[F.col(v) for v in values])
    rpart = right.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                         right_time.alias("__t"), F.lit(1).alias("__kind"),
                         F.lit(None).alias("__l"), rstruct.alias("__r"))
    lpart = lpart.withColumn("__r", F.lit(None).cast(rpart.schema["__r"].dataType))
    rpart = rpart.withColumn("__l", F.lit(None).cast(lpart.schema["__l"].dataType))
    return lpart.unionByName(rpart)


def asof_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: Column,
                right_time: Column, values: Sequence[str], strict: bool = False,
                right_order: Sequence[Column] | None = None) -> DataFrame:
    """``left`` plus ``values`` of the latest right row with ``right_time <=`` (``<`` when
    ``strict``) ``left_time`` and equal ``keys``; NULL when there is none.

    Among right rows, "latest" is the greatest ``right_order`` (default: the
    right time), compared as a running maximum, so ties are deterministic.
    """
    order = list(right_order) if right_order is not None else [right_time]
    tl = _timeline(left, right, keys, left_time, right_time, order, values, strict)
    kcols = [f"__k{i}" for i in range(len(keys))]
    w = (Window.partitionBy(*kcols).orderBy("__t", "__kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    best = tl.withColumn("__best", F.max("__r").over(w)).filter(F.col("__l").isNotNull())
    return best.select("__l.*", *[F.col(f"__best.{v}").alias(v) for v in values])


def asof_latest_blocked(left: DataFrame, right: DataFrame, keys: Sequence[str],
                        left_time: str, right_time: str, values: Sequence[str],
                        right_order: Sequence[str], strict: bool = False) -> DataFrame:
    """Same result as ``asof_latest`` with the timeline cut into day blocks.

    1. Within each (key, day) the running maximum gives the latest right row
       of the same day up to the left row.
    2. Each (key, day) of the right side is summarised by its maximum row.
    3. The latest summary of an earlier day is carried to each left
       (key, day) over a per-key series with one row per day.
    The answer is the greater of 1 and 3.
    """
    wanted = list(values)
    values = list(dict.fromkeys([*right_order, *values]))
    lday = F.to_date(left_time)
    rday = F.to_date(right_time)
    keyed_left = left.withColumn("__day", lday)
    keyed_right = right.withColumn("__day", rday)
    order_cols = [F.col(o) for o in right_order]
    same_day = asof_latest(keyed_left, keyed_right, [*keys, "__day"], F.col(left_time),
                           F.col(right_time), values, strict, order_cols)
    rstruct = F.struct(*[F.col(o).alias(f"__o{i}") for i, o in enumerate(right_order)],
                       *[F.col(v) for v in values])
    daily = keyed_right.groupBy(*keys, "__day").agg(F.max(rstruct).alias("__r"))
    left_days = keyed_left.select(*keys, "__day").distinct()
    # strictly earlier days: left markers sort before the same day's summary
    carry = _timeline(left_days, daily.select(*keys, "__day", "__r.*"), keys, F.col("__day"),
                      F.col("__day"), [F.col(f"__o{i}") for i in range(len(right_order))],
                      values, strict=True)
    kcols = [f"__k{i}" for i in range(len(keys))]
    w = (Window.partitionBy(*kcols).orderBy("__t", "__kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (carry.withColumn("__best", F.max("__r").over(w)).filter(F.col("__l").isNotNull())
               .select("__l.*", F.col("__best").alias("__prev")))
    merged = same_day.join(carried, [*keys, "__day"], "left")
    prev = F.col("__prev")
    here_set = F.col(right_order[0]).isNotNull() if right_order else F.lit(True)
    pick_here = here_set & (prev.isNull() | (F.struct(*[F.col(o).alias(f"__o{i}") for i, o in enumerate(right_order)])
                                             >= F.struct(*[prev[f"__o{i}"].alias(f"__o{i}") for i in range(len(right_order))])))
    out_cols = [c for c in left.columns]
    return merged.select(*out_cols, *[
        F.when(pick_here, F.col(v)).otherwise(prev[v]).alias(v) for v in wanted])
