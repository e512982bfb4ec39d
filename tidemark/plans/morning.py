"""Morning run: context table, rule signals and PENDING decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.context import build_context, universe
from tidemark.operators.features import latest_features
from tidemark.operators.screens import ScreenParams, tier2_screen
from tidemark.operators.signals import (SignalParams, merge_pending, pending_decisions,
                                        quant_signal)
from tidemark.plans.common import Tables, resolve_as_of
from tidemark.plans.nightly import build_news, build_price_bars, build_tier3, valid_bars
from tidemark.session import checkpoint_dir


class Night:
    """The nightly tables of one run date.

    The features feed both screens and the context: they are worked out once and kept in the shared checkpoint folder.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, as_of=None,
                 screen: ScreenParams = ScreenParams()):
        self.tables = Tables(spark, tables_dir)
        self.as_of = resolve_as_of(self.tables.bar_landing, "date", as_of)
        self.screen = screen
        self.valid_bars = valid_bars(self.tables.bar_landing)
        checkpoint_dir(spark)
        self.features = latest_features(build_price_bars(self.tables.bar_landing), self.as_of).checkpoint()
        self.tier2 = tier2_screen(self.features, self.as_of, screen)
        self.tier3 = build_tier3(self.features, self.tier2, self.valid_bars,
                                 self.tables.filing_feed, self.tables.company_directory,
                                 self.as_of, screen)

    @property
    def candidates(self) -> DataFrame:
        return self.tier2.unionByName(self.tier3)

    @property
    def universe(self) -> DataFrame:
        return universe(self.tables.company_directory, self.candidates)

    def context(self) -> DataFrame:
        news = build_news(self.tables.news_landing)
        return build_context(self.features, news, self.universe, self.as_of)


def context_cache_build(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Context table of the day: universe tickers with features, news sentiment and tier."""
    return Night(spark, tables_dir, as_of).context()


def quant_signal_run(spark: SparkSession, tables_dir: str, as_of=None,
                     params: SignalParams = SignalParams()) -> DataFrame:
    """The day's decisions after merging new PENDING rows from the rule signal."""
    night = Night(spark, tables_dir, as_of)
    signals = quant_signal(night.context(), params)
    pending = pending_decisions(signals, night.as_of)
    return merge_pending(night.tables.decision_log, pending, night.as_of)
