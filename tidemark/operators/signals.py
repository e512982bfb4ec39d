"""Rule-based quant signal and the PENDING decisions it creates."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SignalParams:
    deep_oversold: float = 30.0
    oversold: float = 40.0
    deep_overbought: float = 70.0
    overbought: float = 60.0
    min_volume_ratio: float = 1.5
    min_change: float = 0.03
    high_confidence: float = 0.85
    low_confidence: float = 0.60


# Reason texts of the signal rules (printf patterns over rsi, volume ratio, macd).
REASON_DEEP_OVERSOLD = "Strong buy: RSI at %.1f on %.1f times the usual volume (MACD %+.4f)"
REASON_OVERSOLD = "Buy: low RSI of %.1f while MACD is rising (%+.4f); %.1f times the usual volume"
REASON_DEEP_OVERBOUGHT = "Strong sell: RSI at %.1f on %.1f times the usual volume (MACD %+.4f)"
REASON_OVERBOUGHT = "Sell: high RSI of %.1f while MACD is falling (%+.4f); %.1f times the usual volume"
REASON_NEUTRAL = "No rule applies at an RSI of %.1f"
REASON_MISSING = "RSI or MACD is missing"


def quant_signal(df: DataFrame, p: SignalParams = SignalParams()) -> DataFrame:
    """Add ``quant_action``, ``quant_confidence``, ``confidence_tier`` and ``quant_reason``.

    The first rule that holds wins.  A NULL or NaN rsi/macd gives HOLD (in
    Spark ``NaN > 70`` is true, so NaN is tested explicitly); a NULL or zero
    volume ratio reads as 1.0 and a NULL 5-day change as 0.
    """
    rsi, macd = F.col("rsi_14"), F.col("macd")
    v = F.when(F.col("vol_ratio_20d").isNull() | (F.col("vol_ratio_20d") == 0), F.lit(1.0)) \
        .otherwise(F.col("vol_ratio_20d"))
    c = F.coalesce(F.col("price_change_5d"), F.lit(0.0))
    missing = rsi.isNull() | macd.isNull() | F.isnan(rsi) | F.isnan(macd)

    def out(action: str, conf: float, tier: str, reason: Column) -> Column:
        return F.struct(F.lit(action).alias("action"), F.lit(conf).cast("double").alias("confidence"),
                        F.lit(tier).alias("tier"), reason.alias("reason"))

    sig = (F.when(missing, out("HOLD", 0.0, "LOW", F.lit(REASON_MISSING)))
           .when((rsi < p.deep_oversold) & (v >= p.min_volume_ratio)
                 & ((macd > 0) | (c > p.min_change)),
                 out("BUY", p.high_confidence, "HIGH",
                     F.format_string(REASON_DEEP_OVERSOLD, rsi, v, macd)))
           .when((rsi < p.oversold) & (macd > 0),
                 out("BUY", p.low_confidence, "LOW",
                     F.format_string(REASON_OVERSOLD, rsi, macd, v)))
           .when((rsi > p.deep_overbought) & (v >= p.min_volume_ratio)
                 & ((macd < 0) | (c < -p.min_change)),
                 out("SELL", p.high_confidence, "HIGH",
                     F.format_string(REASON_DEEP_OVERBOUGHT, rsi, v, macd)))
           .when((rsi > p.overbought) & (macd < 0),
                 out("SELL", p.low_confidence, "LOW",
                     F.format_string(REASON_OVERBOUGHT, rsi, macd, v)))
           .otherwise(out("HOLD", 0.0, "LOW", F.format_string(REASON_NEUTRAL, rsi))))
    return (df.withColumn("__sig", sig)
            .withColumn("quant_action", F.col("__sig.action"))
            .withColumn("quant_confidence", F.col("__sig.confidence"))
            .withColumn("confidence_tier", F.col("__sig.tier"))
            .withColumn("quant_reason", F.col("__sig.reason"))
            .drop("__sig"))


def decision_id(ticker: Column, as_of: dt.date) -> Column:
    """Deterministic decision id: a hash of the business key (ticker, day)."""
    return F.sha2(F.concat_ws("|", ticker, F.lit(as_of.isoformat())), 256)


def pending_decisions(signals: DataFrame, as_of: dt.date) -> DataFrame:
    """Non-HOLD signals as new PENDING decision rows dated ``as_of``."""
    acts = signals.filter(F.col("quant_action") != "HOLD")
    return acts.select(
        decision_id(F.col("ticker"), as_of).alias("id"),
        F.lit(as_of.isoformat()).cast("timestamp").alias("decided_at"),
        "ticker", "tier", "quant_action", "quant_confidence", "quant_reason",
        F.lit("PENDING").alias("action_taken"))


def merge_pending(decisions: DataFrame, pending: DataFrame, as_of: dt.date) -> DataFrame:
    """The day's decisions after an idempotent rerun-safe merge.

    Same-day PENDING rows are replaced; a ticker that already has a resolved
    decision today gets no new row.  Running it again on its own output adds
    nothing.
    """
    cols = pending.columns
    today = decisions.filter(F.to_date("decided_at") == F.lit(as_of.isoformat()).cast("date"))
    kept = today.filter(F.col("action_taken") != "PENDING").select(*cols)
    fresh = (pending.join(kept.select("ticker").distinct(), "ticker", "left_anti")
             .dropDuplicates(["ticker"]))
    return kept.unionByName(fresh.select(*cols))


def signal_summary(signals: DataFrame) -> DataFrame:
    """Counts of HOLD and non-HOLD signals."""
    return signals.groupBy(F.when(F.col("quant_action") == "HOLD", "HOLD")
                           .otherwise("ACTION").alias("kind")).count()
