"""Position sizing, pre-trade risk checks and the loss halt."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RiskParams:
    base_pct: float = 0.02
    vol_pct: float = 0.005
    max_pct: float = 0.05
    stop_atr_multiple: float = 2.0
    tier_factors: dict = field(default_factory=lambda: {"tier1": 1.0, "tier2": 0.6, "tier3": 0.4})
    max_positions: int = 10
    max_position_share: float = 0.25
    daily_loss_limit: float = -0.02
    drawdown_limit: float = -0.10


def position_size(df: DataFrame, pv: Column, price: Column, atr: Column, modifier: Column,
                  tier: Column, p: RiskParams = RiskParams()) -> DataFrame:
    """Add ``qty``, ``dollar_amount`` and ``stop_loss_price``.

    base = 2% of pv; vol = 0.5% of pv / (atr/price) when atr > 0 and price > 0,
    else base; dollars = min(base, vol) * modifier * tier factor, at most 5%
    of pv; qty = floor(dollars/price) (0 when price <= 0 or missing);
    stop = round(price - 2 atr, 2), NULL when atr is NULL or 0.
    """
    base = pv * p.base_pct
    vol = F.when((atr > 0) & (price > 0), pv * p.vol_pct / (atr / price)).otherwise(base)
    factor = F.lit(1.0)
    for name, value in p.tier_factors.items():
        factor = F.when(tier == name, F.lit(value)).otherwise(factor)
    dollars = F.least(F.least(base, vol) * modifier * factor, pv * p.max_pct)
    qty = F.when(price > 0, F.floor(dollars / price)).otherwise(F.lit(0)).cast("bigint")
    qty = F.coalesce(qty, F.lit(0).cast("bigint"))
    return (df.withColumn("qty", qty)
            .withColumn("dollar_amount", F.round(F.col("qty") * F.coalesce(price, F.lit(0.0)), 2))
            .withColumn("stop_loss_price",
                        F.when(atr.isNotNull() & (atr != 0),
                               F.round(price - p.stop_atr_multiple * atr, 2))))


def check_reason(qty: Column, open_count: Column, held: Column, ticker: Column,
                 share: Column, p: RiskParams) -> Column:
    """The first pre-trade rule that a sized trade breaks, or NULL."""
    return (F.when(qty <= 0, F.lit("qty is zero"))
            .when(open_count >= p.max_positions, F.lit("max positions reached"))
            .when(held, F.concat(F.lit("already holding "), ticker))
            .when(share > p.max_position_share, F.lit("position too large")))


def _open_count(held: DataFrame) -> tuple[DataFrame, int]:
    snap = held.select("ticker").distinct()
    return snap, snap.count()


def pre_trade(sized: DataFrame, held: DataFrame, pv: Column,
              p: RiskParams = RiskParams()) -> DataFrame:
    """Check every sized row against one positions snapshot (``held``: one ticker column).

    Adds ``allowed`` and ``reason`` (the first failing rule).  The number of
    open positions is one scalar; held tickers join by key.
    """
    snap, n_open = _open_count(held)
    rows = sized.join(snap.withColumn("__held", F.lit(True)), "ticker", "left")
    share = F.col("qty") * F.col("price") / pv
    reason = check_reason(F.col("qty"), F.lit(n_open), F.coalesce(F.col("__held"), F.lit(False)),
                           F.col("ticker"), share, p)
    return (rows.withColumn("reason", reason)
            .withColumn("allowed", F.col("reason").isNull())
            .drop("__held"))


def sequential_pre_trade(sized: DataFrame, held: DataFrame, pv: Column,
                         p: RiskParams = RiskParams()) -> DataFrame:
    """Pre-trade checks in decision order, each approval counting for later rows.

    Processing rows one by one would need a single task.  Instead: only the
    first eligible row of each ticker can ever be approved (a later one is
    either "already holding" or past the position limit), and approvals stop
    after ``max_positions - open`` of them, so the approved rows are the
    first K eligible first-per-ticker rows in decision order: a top-K with K
    at most ``max_positions``.  Those K rows (a proven bound) become literal
    conditions telling each row how many approvals precede it and whether
    its ticker is already taken.
    """
    snap, n_open = _open_count(held)
    rows = (sized.join(snap.withColumn("__held", F.lit(True)), "ticker", "left")
            .withColumn("__held", F.coalesce(F.col("__held"), F.lit(False))))
    share = F.col("qty") * F.col("price") / pv
    eligible = rows.filter((F.col("qty") > 0) & ~F.col("__held")
                           & ~(F.coalesce(share, F.lit(0.0)) > p.max_position_share))
    first_per_ticker = Window.partitionBy("ticker").orderBy("decided_at", "id")
    firsts = eligible.withColumn("__n", F.row_number().over(first_per_ticker)).filter("__n = 1")
    room = max(p.max_positions - n_open, 0)
    approved = (firsts.orderBy("decided_at", "id").limit(room)
                .select("id", "ticker", F.date_format("decided_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")
                        .alias("decided_at")).collect()) if room else []
    prior = F.lit(0)
    taken = F.lit(False)
    for row in approved:
        at = F.lit(row["decided_at"]).cast("timestamp")
        before = (at < F.col("decided_at")) | ((at == F.col("decided_at"))
                                               & (F.lit(row["id"]) < F.col("id")))
        prior = prior + F.when(before, 1).otherwise(0)
        taken = taken | (before & (F.col("ticker") == F.lit(row["ticker"])))
    reason = check_reason(F.col("qty"), F.lit(n_open) + prior, F.col("__held") | taken,
                           F.col("ticker"), share, p)
    return (rows.withColumn("reason", reason).withColumn("allowed", F.col("reason").isNull())
            .drop("__held"))


def loss_halt(equity: DataFrame, p: RiskParams = RiskParams()) -> DataFrame:
    """Per snapshot: daily loss against the start-of-day value, drawdown from the running
    peak, and whether trading halts."""
    return account_halts(equity, p).drop("portfolio_value")


def account_halts(equity: DataFrame, p: RiskParams = RiskParams()) -> DataFrame:
    """``loss_halt`` with each snapshot's portfolio_value.

    The running peak is computed in day blocks: the peak of all earlier days
    (a per-account series with one row per day) combined with the running
    maximum inside the day, so one account's long history never sits in a
    single window partition.
    """
    snaps = (equity.filter(F.col("portfolio_value").isNotNull()).dropDuplicates()
             .withColumn("__day", F.to_date("snapshot_at")))
    day_max = snaps.groupBy("account_id", "__day").agg(F.max("portfolio_value").alias("__dmax"))
    earlier = (Window.partitionBy("account_id").orderBy("__day")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = day_max.withColumn("__prev_peak", F.max("__dmax").over(earlier)).drop("__dmax")
    within = (Window.partitionBy("account_id", "__day").orderBy("snapshot_at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    pv, sod = F.col("portfolio_value"), F.col("last_equity")
    rows = (snaps.withColumn("__run", F.max("portfolio_value").over(within))
            .join(carry, ["account_id", "__day"])
            .withColumn("peak", F.greatest("__run", "__prev_peak")))
    peak = F.col("peak")
    daily = F.when(sod != 0, (pv - sod) / sod).otherwise(F.lit(0.0))
    drawdown = F.when(peak != 0, (pv - peak) / peak).otherwise(F.lit(0.0))
    reason = (F.when(F.col("daily") <= p.daily_loss_limit, F.lit("daily loss"))
              .when(F.col("drawdown") <= p.drawdown_limit, F.lit("drawdown")))
    return (rows.withColumn("daily", daily).withColumn("drawdown", drawdown)
            .withColumn("reason", reason)
            .select("account_id", "snapshot_at", "portfolio_value", "daily", "drawdown",
                    F.col("reason").isNotNull().alias("halted"), "reason"))
