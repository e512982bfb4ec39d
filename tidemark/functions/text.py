"""Text column functions: negative-phrase sentiment, word sets, Jaccard similarity.

All are built-in column expressions (JVM-side, inside whole-stage codegen);
no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Negative finance phrases of the monitor's keyword scorer, matched as
# lower-case substrings of "headline summary".
NEGATIVE_PHRASES = (
    "miss", "misses", "missed", "disappoints", "disappointing", "downgrade", "downgraded",
    "cuts guidance", "lowered guidance", "warning", "profit warning", "warns",
    "revenue decline", "recall", "investigation", "lawsuit", "layoffs", "bankruptcy",
    "default", "fraud", "scandal", "loss wider", "guidance cut",
)

# Scores for 0, 1 and 2-or-more phrase hits.
KEYWORD_SCORES = (0.0, -0.4, -0.75)


def joined_text(headline: Column, summary: Column) -> Column:
    """lower(headline + ' ' + summary) with NULL parts read as ''."""
    return F.lower(F.concat(F.coalesce(headline, F.lit("")), F.lit(" "),
                            F.coalesce(summary, F.lit(""))))


def phrase_hits(text: Column, phrases: Sequence[str] = NEGATIVE_PHRASES) -> Column:
    """Number of phrases occurring in ``text`` (each phrase counts once; overlaps count).

    ``text`` is bound once as a lambda variable, so it is built once per row
    however many phrases are tested.
    """
    listed = F.array(*[F.lit(p) for p in phrases])
    per_text = F.transform(F.array(text),
                           lambda t: F.size(F.filter(listed, lambda p: F.instr(t, p) > 0)))
    return per_text[0].cast("int")


def keyword_score(hits: Column) -> Column:
    """0.0, -0.4 or -0.75 for 0, 1 or more hits (``hits`` referenced once)."""
    scores = F.array(*[F.lit(v) for v in KEYWORD_SCORES])
    return F.element_at(scores, F.least(F.greatest(hits, F.lit(0)), F.lit(2)) + 1).cast("double")


def word_set(text: Column) -> Column:
    """Distinct maximal runs of letters and digits of the lower-cased text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 0))


def jaccard(a: Column, b: Column) -> Column:
    """|a ∩ b| / |a ∪ b| of two word sets; NULL when both are empty."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - inter
    return F.when(union > 0, inter / union)
