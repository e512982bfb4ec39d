"""Row expectations, quarantine and keyed deduplication.

A rule is a named boolean column.  A rule that evaluates to NULL counts as
broken, so ``NULL > 0`` never lets a row through.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named row rule; ``check`` is a SQL boolean expression."""

    name: str
    check: str

    def holds(self) -> Column:
        return F.coalesce(F.expr(self.check), F.lit(False))


# Row rules of the three landings, in reporting order.
BAR_RULES = (
    Rule("ticker_present", "ticker IS NOT NULL"),
    Rule("positive_volume", "volume > 0"),
    Rule("positive_close", "close > 0"),
)
NEWS_RULES = (
    Rule("id_present", "id IS NOT NULL"),
    Rule("ticker_present", "ticker IS NOT NULL"),
)
FUNDAMENTALS_RULES = (
    Rule("ticker_present", "ticker IS NOT NULL"),
    Rule("period_present", "period IS NOT NULL"),
)


def all_hold(rules: Sequence[Rule]) -> Column:
    """Whether a row satisfies every rule; never NULL."""
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.holds()
    return cond


def expect(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that satisfy every rule (the drop mode of an expectation)."""
    return df.filter(all_hold(rules))


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of broken rules, in rule order."""
    names = [F.when(~rule.holds(), F.lit(rule.name)) for rule in rules]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def quarantine(df: DataFrame, rules: Sequence[Rule], source: str) -> DataFrame:
    """Rows breaking at least one rule, with the broken rule names and the row as JSON.

    The filter is on the landed columns, not on the list of names, so that it reaches the scan: blocks of a
    file whose statistics show no such row are not read.
    """
    row_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return df.filter(~all_hold(rules)).select(F.lit(source).alias("source"), broken_rules(rules).alias("rules"),
                                              row_json.alias("row_json"))


def violation_counts(df: DataFrame, rules: Sequence[Rule], source: str) -> DataFrame:
    """One row per rule: rows checked and rows breaking the rule (one global aggregate)."""
    aggs = [F.count(F.lit(1)).alias("rows_checked")]
    aggs += [F.sum(F.when(rule.holds(), 0).otherwise(1)).alias(f"v{i}")
             for i, rule in enumerate(rules)]
    counts = df.agg(*aggs)
    per_rule = F.explode(F.array(*[
        F.struct(F.lit(rule.name).alias("rule"),
                 F.coalesce(F.col(f"v{i}"), F.lit(0)).cast("bigint").alias("violations"))
        for i, rule in enumerate(rules)]))
    return (counts.select(F.lit(source).alias("source"), "rows_checked", per_rule.alias("r"))
            .select("source", "r.rule", "rows_checked", "r.violations"))


def dedup(df: DataFrame, keys: Sequence[str], order_by: str, keep: str = "latest") -> DataFrame:
    """One row per key: the row with the latest (or first) ``order_by`` value.

    Implemented as a grouped ``max``/``min`` of a struct that leads with the
    ordering column, so the aggregation is partial (map-side) before the
    shuffle and a key holding a third of the rows does not sit in one task's
    memory.  Ties on ``order_by`` are broken by the remaining columns, which
    keeps reruns deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c != order_by]
    packed = F.struct(F.col(order_by).alias("__o"), *[F.col(c) for c in rest])
    pick = F.max(packed) if keep == "latest" else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("__r"))
    return out.select(*keys, F.col("__r.__o").alias(order_by),
                      *[F.col(f"__r.{c}").alias(c) for c in rest]).select(*df.columns)
