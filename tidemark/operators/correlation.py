"""Groups of holdings whose returns move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.asof import asof_latest


def correlations(returns: np.ndarray, least_days: int) -> np.ndarray:
    """Pearson correlation of all pairs of columns, each over the rows that both have.

    Missing returns are NaN.  Pairs with fewer common rows, or with a side that never changes, get 0.
    """
    there = ~np.isnan(returns)
    centre = np.nan_to_num(np.nanmean(np.where(there.any(axis=0), returns, 0), axis=0)) if len(returns) else 0
    x, known = np.where(there, returns - centre, 0), there.astype(float)
    days, sums, squares = known.T @ known, x.T @ known, (x * x).T @ known
    spread = days * squares - sums * sums  # of the row's column over the days that both have
    moving = spread > 1e-10 * days * squares
    usable = (days >= least_days) & moving & moving.T
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (days * (x.T @ x) - sums * sums.T) / np.sqrt(spread * spread.T)
    return np.where(usable, found, 0.0)


def linked_groups(links: np.ndarray) -> np.ndarray:
    """Smallest member of each node's connected group, for a symmetric matrix of links."""
    reach = links | np.eye(len(links), dtype=bool)
    group = np.arange(len(links))
    while True:
        lowest = np.where(reach, group, len(group)).min(axis=1, initial=len(group))
        if (lowest == group).all():
            return group
        group = lowest


def correlated_groups(holdings: DataFrame, bars: DataFrame, sessions: int = 60, threshold: float = 0.7, least_days: int = 20, limit: float = 0.30) -> DataFrame:
    """(snapshot_date, group_id, tickers, share, over_limit): a row for each day and group of holdings.

    ``holdings`` has snapshot_date, ticker and market_value, once for each day and ticker; ``bars`` ticker, date and close.  Two holdings are
    linked if their daily returns over the newest ``sessions`` dates up to the day correlate above ``threshold``, over at least
    ``least_days`` common dates.  A group is what links connect; its id is its first ticker.  A day's holdings form one matrix in one task.
    """
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    # one row for each trading date
    dates = bars.select("date").distinct().select("date", F.row_number().over(Window.orderBy("date")).alias("number"))
    returns = bars.select("ticker", "date", (F.col("close") / previous - 1).alias("r")).where("r is not null").join(F.broadcast(dates), "date")
    days = asof_latest(holdings.select("snapshot_date").distinct(), dates, [], F.col("snapshot_date"), F.col("date"), ["number"])
    wanted = holdings.join(F.broadcast(days), "snapshot_date").select(
        "snapshot_date", "ticker", "market_value", F.explode_outer(F.sequence(F.col("number") - sessions + 1, F.col("number"))).alias("number"))
    rows = wanted.join(returns.select("ticker", "number", "r"), ["ticker", "number"], "left")

    def grouped(day: pd.DataFrame) -> pd.DataFrame:
        tickers, column = np.unique(day["ticker"].to_numpy(), return_inverse=True)
        numbers, row = np.unique(day["number"].fillna(0).to_numpy(), return_inverse=True)
        table, value = np.full((len(numbers), len(tickers)), np.nan), np.zeros(len(tickers))
        table[row, column] = day["r"].to_numpy(float)
        value[column] = day["market_value"].to_numpy(float)
        group = linked_groups(correlations(table, least_days) > threshold)
        total = value.sum()
        out = [(day["snapshot_date"].iloc[0], tickers[g], tickers[group == g].tolist(), value[group == g].sum() / total if total else None) for g in np.unique(group)]
        return pd.DataFrame(out, columns=["snapshot_date", "group_id", "tickers", "share"])

    found = rows.groupBy("snapshot_date").applyInPandas(grouped, "snapshot_date date, group_id string, tickers array<string>, share double")
    return found.withColumn("over_limit", F.col("share") > limit)
