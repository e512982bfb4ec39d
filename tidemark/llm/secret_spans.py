"""Secrets in texts: what fixed patterns match, and what a trained tagger finds besides."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.secret_tagger import SecretTagger, planted, train
from tidemark.llm.words import slices

# Each kind's pattern, and the group that has to have a least length.
PATTERNS = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
TAGGED = "tagged"
EXAMPLES = 1000  # texts of which a window each is learned from
WINDOW = 300


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all matches of the patterns, by start and then in the order of the kinds."""
    found = [(*m.span(), kind) for kind, (pattern, group, least) in PATTERNS.items() for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda span: span[0])


def _apart(spans: list[tuple[int, int]], known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Tagged spans that overlap no known one; both are in order of their starts."""
    out, k, reached = [], 0, 0
    for start, end in spans:
        while k < len(known) and known[k][0] < end:
            reached = max(reached, known[k][1])
            k += 1
        if reached <= start:
            out.append((start, end, TAGGED))
    return out


def learn_tagger(docs: DataFrame, examples: int = EXAMPLES) -> SecretTagger:
    """Train a tagger on windows of at most ``examples`` texts, chosen by a hash, with made-up secrets planted in them."""
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    share = min(1.0, 4 * examples / max(1, docs.count()))  # so that tasks need not send as many rows each
    rows = docs.where("text <> ''").select(F.xxhash64("doc_id", "text").alias("h"), F.substring(F.col("text"), place.cast("int"), F.lit(WINDOW)).alias("part"))
    rows = rows.where(F.pmod("h", F.lit(1 << 40)) <= share * (1 << 40))
    return train(planted([r.part for r in rows.orderBy("h", "part").limit(examples).collect()]))


def secret_spans(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """(doc_id, spans) with an array of (kind, start, end) for every row of ``docs``, which has doc_id and text.

    Places count code points; ends are exclusive.  All matches of the patterns are returned, those of different kinds may overlap;
    kind ``tagged`` are the tagger's own finds elsewhere.  Spans are in order of their starts, equal ones in the order of the
    kinds.  Null and empty texts have none; repeated rows and null ids give rows of their own.
    """
    order = {kind: k for k, kind in enumerate([*PATTERNS, TAGGED])}

    def find(batches):
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = []
            for text, tagged in zip(texts, tagger.spans(texts)):
                known = pattern_spans(text)
                spans = sorted(known + _apart(tagged, known), key=lambda s: (s[0], order[s[2]]))
                found.append([{"kind": kind, "start": start, "end": end} for start, end, kind in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
