"""Declared schemas of the landed tables and of the tables the jobs publish.

Landings are always read with these schemas, never inferred: a vendor field
that changes type must fail loudly at the read, not silently downstream.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

BAR_LANDING = (
    "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, landed_at TIMESTAMP"
)
NEWS_LANDING = (
    "id STRING, ticker STRING, published_at TIMESTAMP, headline STRING, summary STRING, "
    "full_text STRING, source STRING, raw_json STRING, landed_at TIMESTAMP"
)
FUNDAMENTALS_LANDING = (
    "ticker STRING, period STRING, eps_actual DOUBLE, eps_estimate DOUBLE, "
    "revenue_actual DOUBLE, revenue_estimate DOUBLE, guidance_high DOUBLE, guidance_low DOUBLE, "
    "guidance_sentiment STRING, analyst_target_price DOUBLE, analyst_rating STRING, "
    "updated_at STRING, landed_at TIMESTAMP"
)
COMPANY_DIRECTORY = (
    "entry_no BIGINT, cik_str BIGINT, ticker STRING, title STRING, sector STRING, "
    "universe_tier STRING"
)
FILING_FEED = (
    "entry_id STRING, fetched_at TIMESTAMP, feed_position INT, title STRING, link STRING, "
    "updated STRING, category STRING"
)
MARKET_CALENDAR = (
    "cal_date DATE, is_open BOOLEAN, open_at TIMESTAMP, close_at TIMESTAMP, session STRING"
)
DECISION_LOG = (
    "id STRING, decided_at TIMESTAMP, ticker STRING, tier STRING, quant_action STRING, "
    "quant_confidence DOUBLE, quant_reason STRING, llm_verdict STRING, llm_confidence DOUBLE, "
    "llm_thesis STRING, llm_risk_flags STRING, action_taken STRING, skip_reason STRING, "
    "entry_price DOUBLE, position_size DOUBLE, stop_loss_price DOUBLE, exit_price DOUBLE, "
    "exit_reason STRING, pnl DOUBLE, pnl_pct DOUBLE, hold_days INT, prompt_version STRING"
)
BROKER_ORDERS = (
    "id STRING, client_order_id STRING, symbol STRING, side STRING, type STRING, "
    "order_type STRING, qty STRING, filled_qty STRING, filled_avg_price STRING, "
    "stop_price STRING, status STRING, time_in_force STRING, submitted_at STRING, "
    "filled_at STRING, fetched_at TIMESTAMP"
)
BROKER_POSITIONS = (
    "snapshot_at TIMESTAMP, symbol STRING, qty STRING, avg_entry_price STRING, "
    "current_price STRING, unrealized_pl STRING, market_value STRING, side STRING"
)
MODEL_RESPONSES = (
    "response_id STRING, decision_id STRING, ticker STRING, review_kind STRING, "
    "requested_at TIMESTAMP, http_status INT, response_json STRING"
)
ACCOUNT_EQUITY = (
    "account_id BIGINT, snapshot_at TIMESTAMP, portfolio_value DOUBLE, last_equity DOUBLE, "
    "cash DOUBLE"
)
QUOTE_TICKS = (
    "symbol STRING, quoted_at TIMESTAMP, ask_price DOUBLE, bid_price DOUBLE, ask_size BIGINT, "
    "bid_size BIGINT, received_at TIMESTAMP"
)

MARKET_CAP_LANDING = "ticker STRING, date DATE, market_cap BIGINT, landed_at TIMESTAMP"

SENTIMENT_LABELS = "text_id BIGINT, text STRING, label STRING, agreement DOUBLE"

LANDED = {
    "bar_landing": BAR_LANDING,
    "news_landing": NEWS_LANDING,
    "fundamentals_landing": FUNDAMENTALS_LANDING,
    "company_directory": COMPANY_DIRECTORY,
    "filing_feed": FILING_FEED,
    "market_calendar": MARKET_CALENDAR,
    "decision_log": DECISION_LOG,
    "broker_orders": BROKER_ORDERS,
    "broker_positions": BROKER_POSITIONS,
    "model_responses": MODEL_RESPONSES,
    "account_equity": ACCOUNT_EQUITY,
    "quote_ticks": QUOTE_TICKS,
    "market_cap_landing": MARKET_CAP_LANDING,
    "sentiment_labels": SENTIMENT_LABELS,
}

# Published tables.
PRICE_BARS = (
    "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, rsi_14 DOUBLE, macd DOUBLE, atr_14 DOUBLE, vol_ratio_20d DOUBLE"
)
QUANT_FEATURES = (
    "ticker STRING, date DATE, close DOUBLE, volume BIGINT, rsi_14 DOUBLE, macd DOUBLE, "
    "atr_14 DOUBLE, vol_ratio_20d DOUBLE, price_change_5d DOUBLE"
)
CANDIDATES = (
    "ticker STRING, screen_date DATE, tier STRING, trigger_reason STRING, "
    "tier3_event STRING, tier3_event_detail STRING"
)
TRADES = (
    "id STRING, decision_id STRING, ticker STRING, side STRING, order_type STRING, "
    "quantity DOUBLE, filled_price DOUBLE, submitted_at TIMESTAMP, filled_at TIMESTAMP"
)
SELL_ACTIONS = (
    "ticker STRING, entry_time TIMESTAMP, action STRING, reason STRING, decided_at TIMESTAMP, "
    "quantity DOUBLE, price DOUBLE"
)


def struct(ddl: str) -> StructType:
    """The ``StructType`` of a DDL column list."""
    return StructType.fromDDL(ddl)
