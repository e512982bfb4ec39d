"""Position monitoring and exit reconciliation over broker records.

Runs every half hour in production: stop-loss hits, alarming news since
entry with exit verdicts, and the reconciliation of closed positions with
their sell fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.asof import asof_latest
from tidemark.operators.broker import (filled_orders, mid_quotes as quote_mids, normalize_orders as
                                       order_rows, position_state as state_rows, positions_at,
                                       stop_hits as stop_rows, typed_orders)
from tidemark.functions.timestamps import to_double
from tidemark.operators.correlation import correlated_groups as return_groups
from tidemark.operators.sentiment import alarming, keyword_sentiment
from tidemark.operators.verdicts import parse_exit_verdicts as exit_verdict_rows
from tidemark.plans.common import Tables, end_of_day, resolve_as_of, resolve_at
from tidemark.plans.nightly import build_news, valid_bars


def normalize_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trade rows, one per broker order id at its newest poll."""
    return order_rows(Tables(spark, tables_dir).broker_orders)


def recent_filled_orders(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """The ``n`` newest filled orders, ranked."""
    return filled_orders(Tables(spark, tables_dir).broker_orders, n)


def mid_quotes(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Latest usable mid price per symbol at ``at`` (default: the newest quote time)."""
    quotes = Tables(spark, tables_dir).quote_ticks
    return quote_mids(quotes, resolve_at(quotes, "quoted_at", at))


MID_QUOTES_SQL = """
WITH cutoff AS (SELECT max(quoted_at) AS t FROM quote_ticks),
k AS (SELECT q.* FROM quote_ticks q, cutoff WHERE quoted_at <= t AND received_at <= t),
b AS (SELECT symbol, arg_max(struct_pack(quoted_at, received_at, ask_price, bid_price),
                              struct_pack(quoted_at, received_at, ask_price, bid_price)) AS q
      FROM k GROUP BY 1)
SELECT symbol, q.quoted_at AS quoted_at,
       CASE WHEN coalesce(q.ask_price, 0) <> 0 AND coalesce(q.bid_price, 0) <> 0 THEN (q.ask_price + q.bid_price) / 2
            WHEN coalesce(q.ask_price, 0) <> 0 THEN q.ask_price
            WHEN coalesce(q.bid_price, 0) <> 0 THEN q.bid_price ELSE 0.0 END AS mid
FROM b
"""

CLOSED_DECISIONS_SQL = """
WITH d AS (SELECT max(CAST(decided_at AS DATE)) AS as_of FROM decision_log),
k AS (SELECT p.* FROM broker_positions p, d WHERE snapshot_at <= CAST(as_of AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND),
held AS (SELECT DISTINCT symbol FROM k WHERE CAST(snapshot_at AS DATE) = (SELECT max(CAST(snapshot_at AS DATE)) FROM k))
SELECT id, ticker, decided_at, entry_price FROM decision_log
WHERE action_taken = 'BUY' AND exit_price IS NULL AND entry_price IS NOT NULL
  AND ticker NOT IN (SELECT symbol FROM held)
"""


def _state(tables: Tables, at) -> tuple[DataFrame, str]:
    at = resolve_at(tables.broker_positions, "snapshot_at", at)
    return state_rows(tables.broker_positions, tables.broker_orders, at), at


def position_state(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Open positions at ``at`` with stop price and entry time."""
    return _state(Tables(spark, tables_dir), at)[0]


def stop_hits(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Open positions at or below their stop price."""
    return stop_rows(_state(Tables(spark, tables_dir), at)[0])


def news_since_entry(state: DataFrame, news: DataFrame, at: str, k: int = 10) -> DataFrame:
    """Per open position not stopped out: its ``k`` newest articles since entry.

    Positions are few (one row per held ticker), so the join fans out only
    into the held tickers' news; ``row_number() <= k`` is limited per task
    before the shuffle.
    """
    live = (state.join(stop_rows(state).select("ticker"), "ticker", "left_anti")
            .filter(F.col("entry_time").isNotNull()).select("ticker", "entry_time"))
    t = F.lit(at).cast("timestamp")
    joined = (news.join(live, "ticker")
              .filter((F.col("published_at") >= F.col("entry_time")) & (F.col("published_at") <= t)))
    w = Window.partitionBy("ticker").orderBy(F.col("published_at").desc(), F.col("id"))
    return (joined.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("ticker", F.col("rank").cast("int").alias("rank"), "id", "published_at",
                    "headline", "summary"))


def breaking_news(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Ten newest articles since entry for each open position not stopped out."""
    tables = Tables(spark, tables_dir)
    state, at = _state(tables, at)
    return news_since_entry(state, build_news(tables.news_landing), at)


def parse_exit_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EXIT/HOLD verdict per exit review response."""
    return exit_verdict_rows(Tables(spark, tables_dir).model_responses).drop("requested_at")


def _alarming_since_entry(tables: Tables, at):
    state, at = _state(tables, at)
    news = build_news(tables.news_landing)
    recent = news_since_entry(state, news, at)
    scored = keyword_sentiment(news.select("id", "headline", "summary",
                                           F.lit(None).cast("timestamp").alias("landed_at")))
    flagged = alarming(scored).select("id", "score")
    return state, recent.join(flagged, "id"), at


def exit_review_text(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Review text per open position with alarming news: a position line with the
    unrealized percent, then one line per alarming article."""
    tables = Tables(spark, tables_dir)
    state, alarms, _ = _alarming_since_entry(tables, at)
    line = F.concat(F.date_format("published_at", "d MMM HH:mm"), F.lit(": "),
                    F.concat_ws(" / ", "headline", "summary"))
    lines = (alarms.groupBy("ticker")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", line.alias("l")))),
                                           lambda x: x["l"]), "\n").alias("news_lines")))
    entry, price = F.col("avg_entry_price"), F.col("current_price")
    pct = F.when(entry != 0, (price - entry) / entry * 100).otherwise(F.lit(0.0))
    head = F.format_string("We hold %s of %s, bought at %.2f and quoted at %.2f: %+.1f%% or %+.2f dollars so far.",
                           F.col("qty"), F.col("ticker"), entry, price, pct, F.col("unrealized_pl"))
    text = F.concat(head, F.lit("\nAlarming reports since the purchase:\n"), F.col("news_lines"))
    return state.join(lines, "ticker").select("ticker", text.alias("review_text"))


def position_monitor(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Sell actions of a monitor run: stop-loss hits, and positions with alarming news
    since entry whose newest exit review (requested by ``at``) says EXIT."""
    tables = Tables(spark, tables_dir)
    state, alarms, at = _alarming_since_entry(tables, at)
    stops = stop_rows(state).select("ticker", "action", "reason")
    flagged = alarms.groupBy("ticker").agg(F.count(F.lit(1)).alias("alarms"))
    t = F.lit(at).cast("timestamp")
    reviews = (exit_verdict_rows(tables.model_responses).filter(F.col("requested_at") <= t)
               .groupBy("ticker")
               .agg(F.max(F.struct("requested_at", "response_id", "verdict", "confidence", "reason"))
                    .alias("v")))
    exits = (flagged.join(reviews, "ticker").filter(F.col("v.verdict") == "EXIT")
             .join(stops.select("ticker"), "ticker", "left_anti")
             .select("ticker", F.lit("SELL").alias("action"),
                     F.concat(F.lit("exit review: "), F.coalesce(F.col("v.reason"), F.lit("")))
                     .alias("reason")))
    return stops.unionByName(exits)


def _held_symbols(tables: Tables, as_of) -> DataFrame:
    return positions_at(tables.broker_positions, end_of_day(as_of)).select("ticker")


def closed_decisions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """BUY decisions with an entry and no exit whose ticker is no longer held."""
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables.decision_log, "decided_at", as_of)
    return awaiting_exit(tables.decision_log, _held_symbols(tables, as_of))


def awaiting_exit(decisions: DataFrame, held: DataFrame) -> DataFrame:
    open_buys = decisions.filter((F.col("action_taken") == "BUY") & F.col("exit_price").isNull()
                                 & F.col("entry_price").isNotNull())
    return open_buys.join(held, "ticker", "left_anti").select("id", "ticker", "decided_at",
                                                             "entry_price")


def _reversed(c: str):
    """Time as a decreasing number, so "after" becomes "before"."""
    return -F.unix_micros(F.col(c))


def reconcile(candidates: DataFrame, orders: DataFrame) -> DataFrame:
    """Exit fields for closed decisions from the latest-submitted sell fill after entry.

    "Latest submitted among fills after the decision" is a suffix maximum
    in fill time: on a reversed time axis it becomes an as-of lookup
    (fills strictly before the decision's reversed time), so it runs as one
    sorted pass per ticker instead of a range join.
    """
    fills = (typed_orders(orders)
             .filter((F.col("status") == "filled") & (F.col("side") == "sell")
                     & F.col("filled_at").isNotNull())
             .select("ticker", "id", "filled_at", "submitted_at", "filled_price", "filled_qty",
                     "order_type")
             .withColumnRenamed("id", "fill_id"))
    matched = asof_latest(candidates, fills, ["ticker"], _reversed("decided_at"), _reversed("filled_at"),
                          ["fill_id", "filled_at", "filled_price", "filled_qty", "order_type"],
                          strict=True, right_order=[F.col("submitted_at"), F.col("fill_id")])
    entry, exit_ = F.col("entry_price"), F.col("filled_price")
    return (matched.filter(F.col("fill_id").isNotNull())
            .select("id", exit_.alias("exit_price"),
                    F.when(F.col("order_type") == "stop", F.lit("STOP_LOSS_HIT"))
                    .otherwise(F.lit("LLM_EXIT")).alias("exit_reason"),
                    F.round((exit_ - entry) * F.col("filled_qty"), 2).alias("pnl"),
                    F.when(entry == 0, F.lit(0.0)).otherwise(F.round((exit_ - entry) / entry, 4))
                    .alias("pnl_pct"),
                    F.datediff(F.to_date("filled_at"), F.to_date("decided_at")).cast("int")
                    .alias("hold_days")))


def exit_reconciliation(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Exit updates (by decision id) for closed BUY decisions matched to sell fills."""
    tables = Tables(spark, tables_dir)
    return exits_of(tables, tables.decision_log, as_of)


def exits_of(tables: Tables, decisions: DataFrame, as_of=None) -> DataFrame:
    """Exit updates for the closed ones among the given decisions."""
    as_of = resolve_as_of(decisions, "decided_at", as_of)
    return reconcile(awaiting_exit(decisions, _held_symbols(tables, as_of)), tables.broker_orders)



def sector_exposure(spark: SparkSession, tables_dir: str, at=None, limit: float = 0.25) -> DataFrame:
    """Share of open position value per sector at ``at``, flagged above ``limit``."""
    tables = Tables(spark, tables_dir)
    at = resolve_at(tables.broker_positions, "snapshot_at", at)
    held = positions_at(tables.broker_positions, at)
    sectors = (tables.company_directory.filter(F.col("ticker").isNotNull())
               .groupBy(F.upper(F.trim("ticker")).alias("ticker"))
               .agg(F.max(F.struct("entry_no", "sector")).alias("s"))
               .select("ticker", F.col("s.sector").alias("sector")))
    by_sector = (held.join(sectors, "ticker", "left")
                 .groupBy(F.coalesce("sector", F.lit("Unknown")).alias("sector"))
                 .agg(F.sum("market_value").alias("value")))
    total = F.sum("value").over(Window.partitionBy())
    return (by_sector.withColumn("share", F.when(total != 0, F.col("value") / total))
            .withColumn("over_limit", F.coalesce(F.col("share") > limit, F.lit(False))))


def correlated_exposure(spark: SparkSession, tables_dir: str, at=None, sessions: int = 60,
                        threshold: float = 0.7, min_days: int = 20,
                        limit: float = 0.30) -> DataFrame:
    """Pairs of held tickers whose daily returns over the last ``sessions`` sessions correlate
    above ``threshold``, with their combined share of position value.

    Only held tickers' returns enter the pairing join (a portfolio's
    positions, not the market), joined on the session date.
    """
    tables = Tables(spark, tables_dir)
    at = resolve_at(tables.broker_positions, "snapshot_at", at)
    held = positions_at(tables.broker_positions, at).select("ticker", "market_value")
    t = F.lit(at).cast("timestamp")
    bars = valid_bars(tables.bar_landing).filter(F.col("date").cast("timestamp") < t) \
        .join(held.select("ticker"), "ticker", "left_semi")
    w = Window.partitionBy("ticker").orderBy("date")
    rets = bars.withColumn("r", F.col("close") / F.lag("close").over(w) - 1)
    recent = (tables.bar_landing.select("date").filter(F.col("date").cast("timestamp") < t)
              .distinct().orderBy(F.col("date").desc()).limit(sessions))
    rets = rets.join(recent, "date", "left_semi").filter(F.col("r").isNotNull())
    a = rets.select("date", F.col("ticker").alias("ticker_a"), F.col("r").alias("ra"))
    b = rets.select("date", F.col("ticker").alias("ticker_b"), F.col("r").alias("rb"))
    pairs = (a.join(b, "date").filter(F.col("ticker_a") < F.col("ticker_b"))
             .groupBy("ticker_a", "ticker_b")
             .agg(F.corr("ra", "rb").alias("corr"), F.count(F.lit(1)).alias("days"))
             .filter((F.col("days") >= min_days) & (F.col("corr") > threshold)))
    held = held.withColumn("total", F.sum("market_value").over(Window.partitionBy()))
    va = held.select(F.col("ticker").alias("ticker_a"), F.col("market_value").alias("va"), "total")
    vb = held.select(F.col("ticker").alias("ticker_b"), F.col("market_value").alias("vb"))
    share = (F.col("va") + F.col("vb")) / F.col("total")
    return (pairs.join(va, "ticker_a").join(vb, "ticker_b")
            .select("ticker_a", "ticker_b", "corr", share.alias("combined_share"),
                    (share > limit).alias("over_limit")))


def correlated_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every snapshot day, groups of holdings that move together and their share of position value."""
    tables = Tables(spark, tables_dir)
    newest = tables.broker_positions.groupBy(F.to_date("snapshot_at").alias("snapshot_date"), F.col("symbol").alias("ticker")).agg(
        F.max(F.struct("snapshot_at", F.coalesce(to_double(F.col("market_value")), F.lit(0.0)).alias("value"))).alias("p"))
    return return_groups(newest.select("snapshot_date", "ticker", F.col("p.value").alias("market_value")), valid_bars(tables.bar_landing))
