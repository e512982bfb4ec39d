"""Quality rules for documents, and rejection of those whose statistics are far from their group's.

Each language and source gets the mean and covariance of the three quarters of its documents
that lie closest together (the minimum covariance determinant), so that junk does not shape
the estimate.  The search begins from several centres; each step takes the documents nearest to the estimate so far, which
never raises the determinant, and the least one counts.  A document is rejected when its Mahalanobis distance from there is too large.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import mul
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.joins import counted
from tidemark.llm.words import WHITE_SPACE, words
from tidemark.session import checkpoint_dir

SYMBOLS = "#*$%&|<>"
CORE = 0.75  # share of a group that its estimate rests on
CENTRES = [0.5, 0.25, 0.75]  # quantiles of the statistics from which the search begins,
MEMBERS = 7  # and so many of the documents themselves
FIRST_STEPS = 2  # taken from every centre before the best one is followed to its end
PRIOR_WORDS = 50  # a text's shares are drawn toward its group's as if it had so many more typical words
# Spread that every statistic has at least: characters a word, and symbols, repeated lines and repeated words a word.
LEAST_SPREAD = {"length": 0.3, "symbols": 0.06, "lines": 0.03, "repeats": 0.08}
GROUP = ["lang_key", "source_key"]


def document_statistics(docs: DataFrame) -> DataFrame:
    """Word statistics of every whole text, and whether it fails the base rules.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed to
    doc_id, lang and source.  Lines count as repeated where they have a word and equal an earlier line,
    and words where they lie in a window of five that the text has at least twice.  A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda l: F.length(F.translate(l, WHITE_SPACE, "")) > 0)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "source", words(F.col("text")).alias("words"),
                       F.length(F.translate(text, WHITE_SPACE, "")).alias("word_chars"),
                       (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"), lines.alias("lines"))
    rows = rows.select("doc_id", "lang", "source", F.size("words").alias("n_words"), "word_chars", "n_symbols",
                       (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                       F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    grams = F.transform(F.sequence(F.lit(0), F.col("n_words") - 5), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(5)]))
    rows = rows.withColumn("grams", F.when(F.col("n_words") >= 5, grams).otherwise(F.array().cast("array<bigint>"))).drop("hashes")
    rows = rows.withColumn("n_repeat_words", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), _covered("grams", 5)).otherwise(0))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = rows.select("doc_id", "lang", "source", *[F.col(c).cast("long").alias(c) for c in counts])
    return rows.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))


def _covered(grams: str, size: int) -> Column:
    """Places covered by windows of ``size`` that begin wherever an entry occurs at least twice."""
    placed = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    # equal entries stand side by side once sorted; each is compared with its neighbours
    pairs = F.zip_with(placed, F.slice(placed, 2, F.size(grams)), lambda a, b: F.when(a["g"] == b["g"], F.array(a["i"], b["i"])))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(starts, begin, lambda a, i: F.struct(
        (a["n"] + i + size - F.greatest(i, a["end"])).alias("n"), (i + size).alias("end")), lambda a: a["n"])


def quality_verdicts(docs: DataFrame, rejected: float = 1e-3) -> DataFrame:
    """Statistics and verdict for every document.

    ``docs`` has doc_id, text, lang and source.  Documents that fail the base rules are not
    kept; of the others, those are not kept whose distance from their group has less than the
    probability ``rejected`` under a normal distribution.  Null languages and sources form
    groups of their own; repeated rows and null ids are judged like any others.  Returns the statistics, base_failed, distance (null where the base
    rules fail) and kept.
    """
    checkpoint_dir(docs.sparkSession)
    stats = document_statistics(docs).withColumns({
        "lang_key": F.coalesce("lang", F.lit("")), "source_key": F.coalesce("source", F.lit(""))}).checkpoint()
    passed = stats.where("not base_failed")
    typical = passed.groupBy(*GROUP).agg(F.percentile_approx(F.col("word_chars") / F.col("n_words"), 0.5).alias("typical")).checkpoint()
    weight = F.col("n_words") + PRIOR_WORDS
    kept = [c for c in stats.columns if c not in GROUP]
    vectors = passed.join(counted(typical), GROUP).select(*kept, *GROUP, *[v.alias(k) for k, v in {
        "length": (F.col("word_chars") + PRIOR_WORDS * F.col("typical")) / weight, "symbols": F.col("n_symbols") / weight,
        "lines": F.col("n_dup_lines") / weight, "repeats": F.col("n_repeat_words") / weight}.items()]).checkpoint()

    estimate = closest_estimate(vectors)
    failed = stats.where("base_failed").select(*kept, F.lit(None).cast("double").alias("distance"))
    limit = _chi_square(len(LEAST_SPREAD), 1 - rejected)
    return _distances(vectors, estimate).select(*kept, "distance").unionByName(failed).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit))


def closest_estimate(vectors: DataFrame) -> DataFrame:
    """Mean and factored covariance of each group's closest ``CORE`` share: the least determinant found from all centres.

    ``vectors`` has the group's columns and the statistics of ``LEAST_SPREAD``.  Adds the column determinant.
    """
    names = list(LEAST_SPREAD)
    quantiles = vectors.groupBy(*GROUP).agg(*[F.percentile_approx(n, CENTRES).alias(n) for n in names])
    # by hash, the same ones in every run; ranks are cut in each task before the shuffle
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.xxhash64(*names), *names))
    members = vectors.select(*GROUP, place.alias("place"), *names).where(F.col("place") <= MEMBERS)
    centres = quantiles.select(*GROUP, F.posexplode(F.arrays_zip(*names)).alias("centre", "at")).select(*GROUP, "centre", "at.*").unionByName(
        members.withColumn("centre", F.col("place") + len(CENTRES)).drop("place")).select(
        *GROUP, "centre", *[F.col(n).alias(f"mean_{n}") for n in names],
        *[F.lit(0.0).alias(f"cov_{i}_{j}") for i in range(len(names)) for j in range(i + 1)])
    estimate = _factored(centres, 1.0).checkpoint()
    for _ in range(FIRST_STEPS):
        estimate = _closer(vectors, estimate)
    best = estimate.groupBy(*GROUP).agg(F.min_by(F.struct(*[c for c in estimate.columns if c not in GROUP]), F.struct("determinant", "centre")).alias("e"))
    estimate = best.select(*GROUP, "e.*").checkpoint()
    while True:
        closer = _closer(vectors, estimate)
        before = estimate.select(*GROUP, F.col("determinant").alias("before"))
        # each step lowers a determinant by a hundredth or more, so the search ends
        if closer.join(before, GROUP).where("determinant < 0.99 * before").isEmpty():
            return estimate.drop("centre")
        fell = closer.join(before, GROUP).where("determinant < before").drop("before")
        estimate = fell.unionByName(estimate.join(fell.select(*GROUP), GROUP, "left_anti")).checkpoint()


def _closer(vectors: DataFrame, estimate: DataFrame) -> DataFrame:
    """One step of the search: the estimate of those documents that are nearest to the estimate so far."""
    names, search = list(LEAST_SPREAD), [*GROUP, "centre"]
    near = _distances(vectors, estimate)
    core = near.groupBy(*search).agg(F.percentile_approx("distance", CORE, 1000).alias("core")).checkpoint()
    return _factored(near.join(counted(core), search).where("distance <= core").groupBy(*search).agg(
        *[F.avg(n).alias(f"mean_{n}") for n in names],
        *[F.covar_pop(a, b).alias(f"cov_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names[:i + 1])]),
        _core_scale(len(names))).checkpoint()


def _factored(estimate: DataFrame, scale: float) -> DataFrame:
    """Replace covariances by the entries of their Cholesky factor, after adding the least spread, and their determinant."""
    names = list(LEAST_SPREAD)
    for i, a in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}") * scale + (LEAST_SPREAD[a] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}")
            estimate = estimate.withColumn(f"f_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"f_{j}_{j}"))
    root = reduce(mul, [F.col(f"f_{i}_{i}") for i in range(len(names))])
    return estimate.withColumn("determinant", root * root).drop(*[c for c in estimate.columns if c.startswith("cov_")])


def _distances(vectors: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of each vector from its group's mean, for each centre if there are several."""
    names, rows = list(LEAST_SPREAD), vectors.join(counted(estimate), GROUP)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"mean_{a}")
        for k in range(i):
            rest = rest - F.col(f"f_{i}_{k}") * F.col(f"z_{k}")
        rows = rows.withColumn(f"z_{i}", rest / F.col(f"f_{i}_{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(1, len(names))), F.col("z_0") * F.col("z_0"))
    return rows.select(*vectors.columns, *[c for c in estimate.columns if c == "centre"], total.alias("distance"))


def _chi_square(dims: int, share: float) -> float:
    """Quantile of the chi-square distribution (cube-root approximation)."""
    return dims * (1 - 2 / (9 * dims) + NormalDist().inv_cdf(share) * math.sqrt(2 / (9 * dims))) ** 3


def _core_scale(dims: int) -> float:
    """How much larger a normal covariance is than that of its central ``CORE`` share."""
    x, d = _chi_square(dims, CORE), dims + 2
    return CORE / NormalDist().cdf(((x / d) ** (1 / 3) - 1 + 2 / (9 * d)) / math.sqrt(2 / (9 * d)))
