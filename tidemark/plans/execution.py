"""Morning decision run: reviewer verdicts, agreement gate, sizing, risk checks,
decision updates and order records.

Reviewer and broker calls stay outside: their responses and records arrive
as tables (``model_responses``, ``quote_ticks``, ``broker_positions``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.asof import asof_latest
from tidemark.operators.broker import mid_at, positions_at
from tidemark.operators.news import news_before
from tidemark.operators.risk import (RiskParams, loss_halt as halt_rows, position_size,
                                     pre_trade, sequential_pre_trade)
from tidemark.operators.verdicts import agreement_gate as gate, parse_entry_verdicts
from tidemark.plans.common import Tables, day, resolve_as_of, resolve_at
from tidemark.plans.nightly import build_fundamentals, build_news, build_price_bars
from tidemark.session import checkpoint_dir

PROMPT_VERSION = "v1"
DEFAULT_VALUE = 100_000.0  # dollars, where no account value is known
DECISION_COLUMNS = [
    "id", "decided_at", "ticker", "tier", "quant_action", "quant_confidence", "quant_reason",
    "llm_verdict", "llm_confidence", "llm_thesis", "llm_risk_flags", "action_taken",
    "skip_reason", "entry_price", "position_size", "stop_loss_price", "exit_price",
    "exit_reason", "pnl", "pnl_pct", "hold_days", "prompt_version"]


def parse_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer verdict per decision id, with the safe fallback."""
    tables = Tables(spark, tables_dir)
    return parse_entry_verdicts(tables.decision_log, tables.model_responses)


def agreement_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action and size modifier per decision from quant action and reviewer verdict."""
    tables = Tables(spark, tables_dir)
    verdicts = parse_entry_verdicts(tables.decision_log, tables.model_responses)
    rows = tables.decision_log.select("id", "quant_action").join(verdicts, "id")
    return gate(rows).select("id", "quant_action", "verdict", "action", "size_modifier",
                             "skip_reason")


def atr_before(events: DataFrame, price_bars: DataFrame, time_col: str) -> DataFrame:
    """``events`` plus ``atr_14`` of the ticker's latest bar dated before the event's day."""
    bars = price_bars.select("ticker", "date", "atr_14")
    return asof_latest(events, bars, ["ticker"], F.to_date(time_col), F.col("date"), ["atr_14"],
                       strict=True)


def sized_decisions(tables: Tables, decisions: DataFrame, pv: float,
                    p: RiskParams = RiskParams()) -> DataFrame:
    """Gate, price (mid quote at decision time), ATR and size for BUY/SELL decisions."""
    verdicts = parse_entry_verdicts(decisions, tables.model_responses)
    gated = gate(decisions.join(verdicts, "id"))
    trades = gated.filter(F.col("action").isin("BUY", "SELL"))
    priced = mid_at(trades, tables.quote_ticks, "ticker", "decided_at").withColumnRenamed("mid", "price")
    with_atr = atr_before(priced, build_price_bars(tables.bar_landing), "decided_at")
    return position_size(with_atr, F.lit(pv), F.col("price"), F.col("atr_14"),
                         F.col("size_modifier"), F.col("tier"), p)


def position_sizing(spark: SparkSession, tables_dir: str, portfolio_value: float = 100_000.0) -> DataFrame:
    """Share count, dollar amount and stop price for every gated BUY/SELL decision."""
    tables = Tables(spark, tables_dir)
    sized = sized_decisions(tables, tables.decision_log, portfolio_value)
    return sized.select("id", "qty", "dollar_amount", "stop_loss_price")


def _run_snapshot(tables: Tables, at) -> tuple[DataFrame, str]:
    at = resolve_at(tables.broker_positions, "snapshot_at", at)
    return positions_at(tables.broker_positions, at).select("ticker"), at


def pre_trade_checks(spark: SparkSession, tables_dir: str, portfolio_value: float = 100_000.0,
                     at=None) -> DataFrame:
    """Risk verdict per sized decision against one positions snapshot."""
    tables = Tables(spark, tables_dir)
    held, _ = _run_snapshot(tables, at)
    sized = sized_decisions(tables, tables.decision_log, portfolio_value)
    return pre_trade(sized, held, F.lit(portfolio_value)).select("id", "allowed", "reason")


def sequential_checks(spark: SparkSession, tables_dir: str, portfolio_value: float = 100_000.0,
                      at=None) -> DataFrame:
    """Risk verdict per sized decision, approvals counting toward later decisions."""
    tables = Tables(spark, tables_dir)
    held, _ = _run_snapshot(tables, at)
    checkpoint_dir(spark)
    # read twice (bounded top-K of approvals, then every row): materialise once
    sized = sized_decisions(tables, tables.decision_log, portfolio_value).checkpoint()
    return sequential_pre_trade(sized, held, F.lit(portfolio_value)).select("id", "allowed", "reason")


def loss_halt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Halt flag per account snapshot (day loss or drawdown from the running peak)."""
    return halt_rows(Tables(spark, tables_dir).account_equity)


LOSS_HALT_SQL = """
WITH s AS (SELECT DISTINCT * FROM account_equity WHERE portfolio_value IS NOT NULL),
p AS (SELECT *, max(portfolio_value) OVER (PARTITION BY account_id ORDER BY snapshot_at
                                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM s),
r AS (SELECT account_id, snapshot_at,
             CASE WHEN last_equity <> 0 THEN (portfolio_value - last_equity) / last_equity ELSE 0.0 END AS daily,
             CASE WHEN peak <> 0 THEN (portfolio_value - peak) / peak ELSE 0.0 END AS drawdown FROM p)
SELECT account_id, snapshot_at, daily, drawdown,
       daily <= -0.02 OR drawdown <= -0.10 AS halted,
       CASE WHEN daily <= -0.02 THEN 'daily loss' WHEN drawdown <= -0.10 THEN 'drawdown' END AS reason
FROM r
"""

MARKET_CLOSED_SKIP_SQL = """
WITH d AS (SELECT max(CAST(decided_at AS DATE)) AS as_of FROM decision_log),
closed AS (SELECT coalesce((SELECT bool_or(is_open) FROM market_calendar, d WHERE cal_date = d.as_of), false) = false AS c)
SELECT id,
       CASE WHEN c AND action_taken = 'PENDING' AND CAST(decided_at AS DATE) = as_of THEN 'SKIP' ELSE action_taken END AS action_taken,
       CASE WHEN c AND action_taken = 'PENDING' AND CAST(decided_at AS DATE) = as_of THEN 'market closed' ELSE skip_reason END AS skip_reason
FROM decision_log, d, closed
"""


def closed_market(calendar: DataFrame, as_of: dt.date) -> bool:
    """Whether the exchange is closed on ``as_of`` (not listed counts as closed)."""
    row = calendar.filter(F.col("cal_date") == day(as_of)).agg(F.max("is_open")).first()
    return not (row and row[0])


def skip_when_closed(decisions: DataFrame, as_of: dt.date, closed: bool) -> DataFrame:
    """The day's PENDING decisions become SKIP 'market closed' when the market is closed."""
    hit = (F.lit(closed) & (F.col("action_taken") == "PENDING")
           & (F.to_date("decided_at") == day(as_of)))
    return (decisions.withColumn("skip_reason", F.when(hit, F.lit("market closed"))
                                 .otherwise(F.col("skip_reason")))
            .withColumn("action_taken", F.when(hit, F.lit("SKIP")).otherwise(F.col("action_taken"))))


def market_closed_skip(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """All decisions, with the day's PENDING ones skipped when the market is closed."""
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(tables.decision_log, "decided_at", as_of)
    out = skip_when_closed(tables.decision_log, as_of, closed_market(tables.market_calendar, as_of))
    return out.select("id", "action_taken", "skip_reason")


def resolve_decisions(tables: Tables, pending: DataFrame, held: DataFrame, pv: float,
                      prompt_version: str = PROMPT_VERSION, p: RiskParams = RiskParams()) -> DataFrame:
    """Final decision rows: verdict fields, action, skip reason, price, size and stop."""
    verdicts = parse_entry_verdicts(pending, tables.model_responses)
    gated = gate(pending.drop("skip_reason").join(verdicts, "id"))
    trades = gated.filter(F.col("action").isin("BUY", "SELL"))
    priced = mid_at(trades, tables.quote_ticks, "ticker", "decided_at").withColumnRenamed("mid", "price")
    with_atr = atr_before(priced, build_price_bars(tables.bar_landing), "decided_at")
    sized = position_size(with_atr, F.lit(pv), F.col("price"), F.col("atr_14"),
                          F.col("size_modifier"), F.col("tier"), p)
    checked = pre_trade(sized, held, F.lit(pv), p).select(
        "id", "price", "dollar_amount", F.col("stop_loss_price").alias("stop"), "allowed",
        F.col("reason").alias("risk_reason"))
    out = gated.join(checked, "id", "left")
    ok = F.coalesce(F.col("allowed"), F.lit(False))
    traded = F.col("action").isin("BUY", "SELL")
    action = F.when(traded & ok, F.col("action")).otherwise(F.lit("SKIP"))
    skip = (F.when(~traded, F.col("skip_reason"))
            .when(~ok, F.concat(F.lit("pre-trade: "), F.coalesce(F.col("risk_reason"), F.lit("no price")))))
    keep = traded & ok
    return out.select(
        "id", "decided_at", "ticker", "tier", "quant_action", "quant_confidence", "quant_reason",
        F.col("verdict").alias("llm_verdict"), F.col("confidence").alias("llm_confidence"),
        F.col("thesis").alias("llm_thesis"), F.to_json("risk_flags").alias("llm_risk_flags"),
        action.alias("action_taken"), skip.alias("skip_reason"),
        F.when(keep, F.col("price")).alias("entry_price"),
        F.when(keep, F.col("dollar_amount")).alias("position_size"),
        F.when(keep, F.col("stop")).alias("stop_loss_price"),
        "exit_price", "exit_reason", "pnl", "pnl_pct", "hold_days",
        F.lit(prompt_version).alias("prompt_version"))


def account_state(equity: DataFrame, as_of: dt.date) -> tuple[float | None, str | None]:
    """Newest value of the account up to the end of ``as_of``, and why trading halts there, if it does.

    With several accounts, the one with the smallest id trades.
    """
    known = equity.filter((F.to_date("snapshot_at") <= day(as_of)) & F.col("portfolio_value").isNotNull())
    account = known.agg(F.min("account_id")).first()[0]
    if account is None:
        return None, None
    known = known.filter(F.col("account_id") == account)
    value = known.agg(F.max(F.struct("snapshot_at", "portfolio_value")).alias("s")).first().s.portfolio_value
    # any snapshot of the day beyond a limit ends the day's trading
    halt = halt_rows(known).filter(F.col("halted") & (F.to_date("snapshot_at") == day(as_of))).agg(F.min("reason")).first()[0]
    return value, halt


def decision_loop(spark: SparkSession, tables_dir: str, as_of=None,
                  portfolio_value: float | None = None) -> DataFrame:
    """The day's PENDING decisions resolved: market-closed guard, loss halt, verdicts, gate, size,
    pre-trade checks against the snapshot taken before the run."""
    tables = Tables(spark, tables_dir)
    return run_decisions(tables, tables.decision_log, as_of, portfolio_value)


def run_decisions(tables: Tables, decisions: DataFrame, as_of=None,
                  portfolio_value: float | None = None) -> DataFrame:
    """Resolve the PENDING ones of the given decisions for one day.

    Sizes follow the account's own value unless ``portfolio_value`` is given.
    """
    as_of = resolve_as_of(decisions, "decided_at", as_of)
    pending = decisions.filter((F.col("action_taken") == "PENDING")
                               & (F.to_date("decided_at") == day(as_of)))
    if closed_market(tables.market_calendar, as_of):
        return skip_when_closed(pending, as_of, True).select(*DECISION_COLUMNS)
    value, halt = account_state(tables.account_equity, as_of)
    if halt:
        return pending.withColumns({"action_taken": F.lit("SKIP"), "skip_reason": F.lit(f"trading halted: {halt}")}) \
            .select(*DECISION_COLUMNS)
    before_run = (dt.datetime.combine(as_of, dt.time()) - dt.timedelta(microseconds=1))
    held, _ = _run_snapshot(tables, before_run)
    return resolve_decisions(tables, pending, held, portfolio_value or value or DEFAULT_VALUE).select(*DECISION_COLUMNS)


def order_id(decision_id: Column, kind: Column) -> Column:
    """Id of a decision's order record; ``kind`` is market or stop."""
    return F.sha2(F.concat_ws("|", decision_id, kind), 256)


def trade_rows(decisions: DataFrame) -> DataFrame:
    """Order records of executed decisions: a market order, plus a sell stop for BUYs
    with a stop price.  Ids are hashes of (decision id, order kind)."""
    executed = decisions.filter(F.col("action_taken").isin("BUY", "SELL")
                                & F.col("entry_price").isNotNull()
                                & (F.col("entry_price") > 0))
    # the size is a whole number of shares times the price, rounded to cents
    qty = F.round(F.col("position_size") / F.col("entry_price")).cast("double")
    market = F.struct(F.lit("market").alias("kind"), F.lower("action_taken").alias("side"),
                      F.lit("market").alias("order_type"))
    stop = F.struct(F.lit("stop").alias("kind"), F.lit("sell").alias("side"),
                    F.lit("stop").alias("order_type"))
    has_stop = (F.col("action_taken") == "BUY") & F.col("stop_loss_price").isNotNull()
    orders = F.when(has_stop, F.array(market, stop)).otherwise(F.array(market))
    return (executed.select("id", "ticker", "decided_at", qty.alias("quantity"),
                            F.explode(orders).alias("o"))
            .select(order_id(F.col("id"), F.col("o.kind")).alias("id"),
                    F.col("id").alias("decision_id"), "ticker", "o.side", "o.order_type",
                    "quantity", F.lit(None).cast("double").alias("filled_price"),
                    F.col("decided_at").alias("submitted_at"),
                    F.lit(None).cast("timestamp").alias("filled_at")))


def trade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records for every executed decision of the decision table."""
    return trade_rows(Tables(spark, tables_dir).decision_log)


def _fmt(value: Column, pattern: str) -> Column:
    """Formatted number; format_string alone would write a missing one as text."""
    return F.when(value.isNotNull(), F.format_string(pattern, value)).otherwise(F.lit("unknown"))


def pending_context(tables: Tables) -> DataFrame:
    """Per PENDING decision: technicals of the ticker's latest warm bar on or before the
    decision day, its latest fundamentals known then, and up to ten news lines of the
    48 hours before the decision (as one text block, newest first)."""
    pending = tables.decision_log.filter(F.col("action_taken") == "PENDING") \
        .select("id", "decided_at", "ticker", "tier", "quant_action", "quant_confidence",
                "quant_reason")
    bars = build_price_bars(tables.bar_landing).filter(F.col("rsi_14").isNotNull())
    tech = asof_latest(pending, bars, ["ticker"], F.to_date("decided_at"), F.col("date"),
                       ["close", "rsi_14", "macd", "atr_14", "vol_ratio_20d"])
    fund = build_fundamentals(tables.fundamentals_landing).filter(F.col("updated_at").isNotNull())
    with_fund = asof_latest(tech, fund, ["ticker"], F.col("decided_at"), F.col("updated_at"),
                            ["period", "eps_actual", "eps_estimate", "revenue_actual", "revenue_estimate",
                             "guidance_sentiment", "analyst_target_price", "analyst_rating"], right_order=[F.col("updated_at"), F.col("period")])
    news = news_before(pending, build_news(tables.news_landing), "id", F.col("decided_at"))
    line = F.concat(F.lit("* "), F.coalesce(F.col("headline"), F.lit("")), F.lit(" (sentiment "),
                    _fmt(F.col("sentiment_score"), "%+.2f"), F.lit(")"))
    # at most ten lines per decision (rank <= 10), so the list is bounded
    lines = (news.groupBy(F.col("event_id").alias("id"))
             .agg(F.count(F.lit(1)).alias("news_count"), F.avg("sentiment_score").alias("news_sentiment"),
                  F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", line.alias("l")))),
                                           lambda x: x["l"]), "\n").alias("news_block")))
    return with_fund.join(lines, "id", "left") \
        .withColumn("news_count", F.coalesce("news_count", F.lit(0)).cast("bigint"))


def decision_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review inputs of every PENDING decision, as columns."""
    return pending_context(Tables(spark, tables_dir))


def review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One review text per PENDING decision: signal, technicals at the decision date,
    up to ten news lines of the previous 48 hours and the latest fundamentals."""
    ctx = pending_context(Tables(spark, tables_dir))
    known = lambda c, pattern="%.2f": _fmt(F.col(c), pattern)
    said = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    text = F.concat_ws(
        "\n",
        said("Proposed: ", F.col("quant_action"), " ", F.col("ticker"), " (", F.coalesce("tier", F.lit("tier1")), "), sure to ",
             F.format_string("%.0f%%", F.col("quant_confidence") * 100)),
        said("Why: ", F.coalesce("quant_reason", F.lit("no reason given"))),
        said("Price ", known("close"), ", average range ", known("atr_14"), ", RSI ", known("rsi_14", "%.1f"), ", MACD ", known("macd", "%.4f"),
             ", volume against its mean ", known("vol_ratio_20d", "%.1f")),
        said("News of two days: ", F.col("news_count").cast("string"), " articles, mean sentiment ", known("news_sentiment", "%+.2f")),
        F.col("news_block"),
        F.when(F.col("period").isNull(), F.lit("No earnings report is known.")).otherwise(
            said("Report of ", F.col("period"), ": earnings a share ", known("eps_actual"), " against ", known("eps_estimate"), " expected, revenue ",
                 known("revenue_actual", "%.0f"), " against ", known("revenue_estimate", "%.0f"), ", outlook ",
                 F.coalesce("guidance_sentiment", F.lit("unknown")), "; analysts say ", F.coalesce("analyst_rating", F.lit("nothing")),
                 " with a target of ", known("analyst_target_price"))))
    return ctx.select("id", "ticker", text.alias("review_text"))
