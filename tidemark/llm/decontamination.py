"""Documents that contain passages of a benchmark, also where some words were replaced.

Fixed masks pick some of the words in a short span and skip the others, so a replaced word
that falls on a skipped place does not change the picked ones' hash.  Where hashes of document
and benchmark meet, the words around are compared one by one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import SMALL_ROWS, counted
from tidemark.llm.words import words
from tidemark.session import checkpoint_dir

# Masks by the number of words to match and how many of them may be replaced; 1: the word counts, 0: it is skipped.
# Wherever the replaced words stand, one of the masks fits between them.
MASKS = {
    (5, 1): ("111", "1101"), (6, 1): ("1111", "11011"), (7, 1): ("11111", "111101", "110111"), (8, 1): ("111111", "1111011", "1101111"),
    (9, 1): ("1111011", "1101111"), (10, 2): ("111011", "1101011", "1110011"), (11, 2): ("1101011", "1110011"),
    (12, 2): ("11101011", "11010111", "1110010011"), (13, 2): ("11110111", "1100111011", "11101001011"), (14, 2): ("11110111", "1110100111"),
    (15, 3): ("11101011", "110100111", "1100010111"),
}


def masks(width: int, window: int, matching: int) -> tuple[str, ...]:
    """Masks that find every passage of ``width`` words in which at least ``matching`` of ``window`` are equal."""
    replaced = width - -(-width * matching // window)
    # so many neighbouring words are left whole in any case
    return MASKS.get((width, replaced), ("1" * max(1, width // (replaced + 1)),))


def _hashed(rows: DataFrame, used: Mapping[str, Column]) -> DataFrame:
    """A row for each place and mask that the row uses: hash and pos, beside the columns tokens and size and others."""
    span = max(map(len, used), default=1)
    spans = F.arrays_zip(*[F.slice("tokens", k + 1, F.col("size")).alias(f"w{k}") for k in range(span)])
    placed = rows.select("*", F.posexplode(spans).alias("pos", "span"))
    hashes = [F.when(use & (F.col("pos") + len(mask) <= F.col("size")),
                     F.xxhash64(F.lit(mask), *[F.col("span")[f"w{k}"] for k, c in enumerate(mask) if c == "1"])) for mask, use in used.items()]
    return placed.select(*rows.columns, "pos", F.explode(F.array(*hashes).cast("array<long>")).alias("hash")).where("hash is not null")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 15, matching: int = 12) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage: (doc_id, item_id, n_matching).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  They share a passage where, with
    both texts aligned, at least ``matching`` of ``window`` neighbouring words are equal after lower-casing;
    an item shorter than the window must match in the same proportion over its whole length.
    ``n_matching`` counts all equal words of the best alignment.  Null texts and texts
    without words match nothing.
    """
    checkpoint_dir(docs.sparkSession)
    items = (benchmark.select("item_id", words(F.lower("text")).alias("tokens")).withColumn("size", F.size("tokens"))
             .where("size > 0"))
    width = F.least(F.lit(window), F.col("size"))
    # only masks for the lengths that the benchmark has
    by_width = {w: masks(w, window, matching) for w, in items.select(width).distinct().collect()}
    used = {mask: width.isin([w for w in by_width if mask in by_width[w]]) for mask in sorted({m for ms in by_width.values() for m in ms})}
    keys = _hashed(items, used).select("hash", "item_id", F.col("pos").alias("item_pos")).distinct()
    texts = docs.select("doc_id", words(F.lower("text")).alias("tokens")).withColumn("size", F.size("tokens"))
    hits = (_hashed(texts, dict.fromkeys(used, F.lit(True))).join(counted(keys), "hash")
            .select("doc_id", "item_id", (F.col("pos") - F.col("item_pos")).alias("begin")).distinct().checkpoint())
    # only numbers go through the join of hashes; texts with hits are then read again, each once
    found = hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "begin")).alias("hits")).withColumnRenamed("doc_id", "hit_id")
    if hits.count() <= SMALL_ROWS:
        found = F.broadcast(found)
    again = docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("hit_id"))).select(
        "doc_id", words(F.lower("text")).alias("words"), F.col("hits")).select("doc_id", "words", F.inline("hits"))
    passage = F.slice("words", F.greatest("begin", F.lit(0)) + 1, F.col("size") + F.least("begin", F.lit(0)))
    passages = again.join(items, "item_id").select("doc_id", "item_id", "tokens", "size", "begin", passage.alias("passage"))
    # an alignment that begins before the document has its first words missing
    aligned = F.concat(F.array_repeat(F.lit(None).cast("string"), F.greatest(-F.col("begin"), F.lit(0))), F.col("passage"))
    same = F.zip_with("tokens", aligned, lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    total = lambda x: F.aggregate(x, F.lit(0), lambda a, v: a + v)
    close = F.exists(F.sequence(F.lit(1), F.col("size") - width + 1), lambda i: total(F.slice("same", i, width)) * window >= width * matching)
    return (passages.withColumn("same", same).where(close)
            .groupBy("doc_id", "item_id").agg(F.max(total(F.col("same"))).cast("long").alias("n_matching")))
