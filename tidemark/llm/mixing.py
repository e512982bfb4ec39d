"""Choice of documents from many sources so that their tokens meet target weights.

A token budget runs down a tree of domains, languages and sources.  A node that cannot use its
share, even by repeating its documents, leaves the rest to its siblings; only what they cannot
use either goes to other branches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.joins import counted
from tidemark.llm.words import words
from tidemark.session import checkpoint_dir

LEVELS = ["domain_key", "lang_key", "source_key"]


def source_budgets(sizes: DataFrame, weights: Mapping[tuple[str, ...], float], budget: float, max_epochs: float) -> DataFrame:
    """Tokens to take from each source.

    ``sizes`` has the columns of ``LEVELS`` and n_tokens.  ``weights`` maps a node's path, such as
    ("web",) or ("web", "en"), to its weight among its siblings; others weigh 1.  No source gives
    more than ``max_epochs`` times its tokens.  Adds the column budget.
    """
    nodes = sizes.withColumn("room", F.col("n_tokens") * float(max_epochs))
    total = F.lit(float(budget))
    for depth in range(1, len(LEVELS) + 1):
        path, parent = LEVELS[:depth], LEVELS[:depth - 1]
        weight = F.lit(1.0)
        for node, w in weights.items():
            if len(node) == depth:
                weight = F.when(F.array(*path) == F.array(*map(F.lit, node)), float(w)).otherwise(weight)
        level = nodes.groupBy(*path).agg(F.sum("room").alias("cap"), F.first(total).alias("given")).withColumn("weight", weight)
        # fill siblings in the order in which they run full; the rest share what is left by weight
        order = Window.partitionBy(*parent).orderBy(F.expr("try_divide(cap, weight)").asc_nulls_last(), path[-1])
        filled = F.sum("cap").over(order) - F.col("cap")
        open_weight = F.sum("weight").over(Window.partitionBy(*parent)) - F.sum("weight").over(order) + F.col("weight")
        level = level.withColumn("rate", F.when(F.col("weight") > 0, (F.col("given") - filled) / open_weight))
        share = F.least("cap", F.col("weight") * F.max("rate").over(Window.partitionBy(*parent)))
        level = level.select(*path, F.greatest(F.lit(0.0), F.coalesce(share, F.lit(0.0))).alias(f"budget_{depth}"))
        nodes, total = nodes.join(level, path), F.col(f"budget_{depth}")
    return nodes.select(*LEVELS, "n_tokens", total.alias("budget"))


def mix_sources(docs: DataFrame, weights: Mapping[tuple[str, ...], float], share: float = 0.5, max_epochs: float = 4.0,
                seed: int = 0, domains: Mapping[str, str] | None = None) -> DataFrame:
    """Select documents so that each source gives its budget: all columns of ``docs``, n_tokens and copies.

    ``docs`` has doc_id, text, lang and source; tokens are words.  The budget is ``share`` of all tokens.
    ``domains`` maps sources to domains; others belong to the domain "other".
    Each epoch puts a source's documents in another order, fixed by ``seed``.  ``copies`` counts the
    full epochs that the budget covers, plus one for documents in the part of the last epoch that fits in
    whole.  Documents without copies or words are left out.  Null languages and sources count as empty names.
    Columns of ``docs`` named like the added ones are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    domain = F.lit("other")
    for source, name in (domains or {}).items():
        domain = F.when(F.col("source") == source, name).otherwise(domain)
    kept = [c for c in docs.columns if c not in ("domain", "n_tokens", "copies")]
    keyed = docs.select(F.struct(*kept).alias("row"), domain.alias("domain_key"), F.coalesce("lang", F.lit("")).alias("lang_key"),
                        F.coalesce("source", F.lit("")).alias("source_key"), "doc_id",
                        F.size(words(F.col("text"))).cast("long").alias("mix_tokens")).where("mix_tokens > 0")
    narrow = keyed.select(*LEVELS, "doc_id", "mix_tokens").checkpoint()
    sizes = narrow.groupBy(*LEVELS).agg(F.sum("mix_tokens").alias("n_tokens")).checkpoint()
    budget = (sizes.agg(F.sum("n_tokens")).first()[0] or 0) * share
    # rounded, as sums of shares can end a hair below a full number of epochs
    leaves = source_budgets(sizes, weights, budget, max_epochs).withColumn("budget", F.round("budget", 3)).withColumn(
        "epochs", F.floor(F.col("budget") / F.col("n_tokens") + 1e-9)).select(
        *LEVELS, "epochs", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("n_tokens")).alias("rest")).checkpoint()
    leaves = counted(leaves)

    # the last epoch ends at some place in its order: find the part of the order, then the place within it
    place = F.xxhash64(F.lit(seed), "epochs", "doc_id")
    placed = narrow.join(leaves, LEVELS).withColumn("place", place).withColumn("part", F.shiftright("place", 52))
    parts = placed.groupBy(*LEVELS, "part").agg(F.sum("mix_tokens").alias("n"), F.first("rest").alias("rest"))
    before = F.sum("n").over(Window.partitionBy(*LEVELS).orderBy("part")) - F.col("n")
    last = parts.withColumn("before", before).where("before <= rest and before + n > rest").select(*LEVELS, "part", "before")
    upto = F.sum("mix_tokens").over(Window.partitionBy(*LEVELS).orderBy("place", "doc_id"))
    over = placed.join(last, [*LEVELS, "part"]).withColumn("upto", F.col("before") + upto).where("upto > rest")
    ends = over.groupBy(*LEVELS).agg(F.min(F.struct("place", "doc_id")).alias("end")).checkpoint()
    taken = F.coalesce(F.struct(F.col("place"), F.col("doc_id")) < F.col("end"), F.lit(False))
    chosen = keyed.join(leaves, LEVELS).join(counted(ends), LEVELS, "left").withColumn("place", place).withColumn(
        "copies", F.col("epochs") + taken.cast("long")).where("copies > 0")
    return chosen.select("row.*", F.col("domain_key").alias("domain"), F.col("mix_tokens").alias("n_tokens"), "copies")
