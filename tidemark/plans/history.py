"""The price history as a whole: features for models, and a backtest of the rule signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import joined_text, keyword_score, phrase_hits
from tidemark.operators.asof import asof_latest
from tidemark.operators.backtest import backtest
from tidemark.operators.features import FEATURE_COLUMNS, feature_series
from tidemark.operators.signals import SignalParams, quant_signal
from tidemark.plans.common import Tables
from tidemark.plans.nightly import build_fundamentals, build_price_bars, first_news


def strategy_backtest(spark: SparkSession, tables_dir: str, params: SignalParams = SignalParams()) -> DataFrame:
    """The trades that the rule signals would have made over the whole price history."""
    bars = build_price_bars(Tables(spark, tables_dir).bar_landing)
    return backtest(quant_signal(feature_series(bars), params))


def news_by_session(news: DataFrame, days: int = 2) -> DataFrame:
    """Per ticker and date: count and mean keyword score of the articles published on it or the ``days`` before.

    Articles are added up per day first, so each day's totals, not its articles, are copied to the dates they count for.
    """
    score = keyword_score(phrase_hits(joined_text(F.col("headline"), F.col("summary"))))
    daily = (news.filter(F.col("published_at").isNotNull())
             .groupBy("ticker", F.to_date("published_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("total")))
    return (daily.select("ticker", F.explode(F.sequence("day", F.date_add("day", days))).alias("date"), "n", "total")
            .groupBy("ticker", "date")
            .agg(F.sum("n").alias("news_count_48h"), (F.sum("total") / F.sum("n")).alias("avg_score_48h")))


def feature_history(spark: SparkSession, tables_dir: str, horizon: int = 5) -> DataFrame:
    """Per ticker and session the features known that night, and the return over the next ``horizon`` sessions.

    The return is the target for models, not a feature.  The earnings surprise comes from the
    latest period reported by then.
    """
    tables = Tables(spark, tables_dir)
    by_date = Window.partitionBy("ticker").orderBy("date")
    later = F.lead("close", horizon).over(by_date)
    rows = feature_series(build_price_bars(tables.bar_landing)).select(
        *FEATURE_COLUMNS, (later / F.col("close") - 1).alias("forward_return_5d"))
    surprise = (F.col("eps_actual") - F.col("eps_estimate")) / F.abs("eps_estimate")
    reports = (build_fundamentals(tables.fundamentals_landing)
               .filter(F.col("updated_at").isNotNull() & F.col("eps_actual").isNotNull() & (F.col("eps_estimate") != 0))
               .select("ticker", "period", F.to_date("updated_at").alias("known"), surprise.alias("eps_surprise")))
    rows = asof_latest(rows, reports, ["ticker"], F.col("date"), F.col("known"), ["eps_surprise"],
                       right_order=[F.col("period")])
    return rows.join(news_by_session(first_news(tables.news_landing)), ["ticker", "date"], "left").select(
        *FEATURE_COLUMNS, F.coalesce("avg_score_48h", F.lit(0.0)).alias("avg_score_48h"),
        F.coalesce("news_count_48h", F.lit(0)).cast("bigint").alias("news_count_48h"), "eps_surprise", "forward_return_5d")
