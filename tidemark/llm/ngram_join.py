"""Documents whose sets of word n-grams are nearly equal (Jaccard similarity), found exactly.

Two sets with a similarity of p percent or more must share one of their first few members,
whatever fixed order the members are put in, because no more than those can be missing
from the other set.  Documents with equal such prefixes and equal set sizes form one group; groups
that share a prefix member are filtered by size and by the distance between bitmaps of
their sets, and the members of what is left are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.llm.joins import counted
from tidemark.llm.words import mix, slices, window_hashes, word_hashes
from tidemark.session import checkpoint_dir

BITMAP_WORDS = 8
COMMON_SHARE = 0.002  # n-grams in more than this share of a slice's documents come last in the order


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram, an empty one none."""
    hashes, bounds = word_hashes(batch.column("text"), lower=True)
    grams = window_hashes(hashes, size)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            yield np.unique(grams[a:b - size + 1])
        elif b > a:
            yield window_hashes(hashes[a:b], int(b - a))
        else:
            yield hashes[:0]


def ngram_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal n-gram sets.

    ``docs`` has doc_id (unique) and text.  A-Z are lower-cased; a text's set holds its
    distinct ``size``-word n-grams, or the whole word sequence where it is shorter.  Two documents
    link when 100 * |intersection| >= percent * |union|.  Returns one row per document:
    (doc_id, n_shingles, component_id), the component being the smallest linked doc_id.
    A null, empty or wordless text has an empty set, links with nothing and is its own
    component.  Rows with a null doc_id are left out.  N-grams are compared by 64-bit hashes.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, size))
    signed = docs.mapInArrow(
        lambda batches: _signatures(batches, size, percent, common.value),
        "doc_id long, n int, set_key long, prefix array<long>, prefix_key long, bits array<long>").checkpoint()

    # equal sets are one node from here on, named by their smallest document
    copies = ["n", "set_key"]
    nodes = signed.where("n > 0").groupBy(*copies).agg(
        F.min(F.struct("doc_id", "prefix", "prefix_key", "bits")).alias("s")).select("n", "set_key", "s.*").checkpoint()
    groups = nodes.groupBy("n", "prefix_key").agg(
        F.min(F.struct("doc_id", "prefix", "bits")).alias("g"), (F.count("*") > 1).alias("several")).select(
        "n", "prefix_key", F.col("g.doc_id").alias("grp"), "g.prefix", F.col("g.bits").alias("center"), "several")
    members = nodes.select("n", "prefix_key", "doc_id", "bits").join(
        groups.select("n", "prefix_key", "grp", "center", "several"), ["n", "prefix_key"]).select(
        "grp", "n", "doc_id", "bits", "several", _distance("bits", "center").alias("away"))

    # prefix members that several groups have
    postings = groups.select("grp", F.explode("prefix").alias("gram")).repartition("gram")
    shared = postings.groupBy("gram").agg(F.min("grp").alias("first"), F.max("grp").alias("last")).where("first < last")
    postings = postings.join(shared, "gram").select("gram", "grp", "first").checkpoint()

    # first pass: each group against the first group of its n-grams, each member against its group's center
    members = members.join(postings.select("grp").distinct().withColumn("met", F.lit(True)), "grp", "left").where(
        "met or several").drop("met", "several").checkpoint()
    centers = members.where("doc_id = grp").select("grp", "n", "bits")
    stars = (postings.where("first < grp").groupBy(F.col("first").alias("a"), F.col("grp").alias("b")).agg(F.count("*").alias("shared"))
             .join(_named(centers, "a", "grp"), "a").join(_named(centers, "b", "grp"), "b")
             .where(_close(percent) & _prefixes_agree(percent)).select("a", "b"))
    inside = members.where("doc_id <> grp").where(
        F.col("away") <= _slack(percent, F.col("n"), F.col("n"))).select(F.col("grp").alias("a"), F.col("doc_id").alias("b"))
    links = _verified(stars.unionByName(inside), docs, size, percent).checkpoint()
    found = connected_components(links)

    # second pass: only pairs that the first one left in different components
    placed = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")).checkpoint()
    spread = placed.groupBy("grp").agg(
        F.first("n").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.max("away").alias("radius"), F.max(F.when(F.col("doc_id") == F.col("grp"), F.col("bits"))).alias("bits")).select(
        "grp", "n", "low", "high", "radius", *[_folded("bits", k).alias(f"fold_{k}") for k in range(2)])
    open_grams = postings.join(spread, "grp")
    mixed = open_grams.groupBy("gram").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l < h").select("gram")
    open_grams = open_grams.join(mixed, "gram")
    a, b = (_named(open_grams.drop("first"), s, "grp", keep="gram") for s in "ab")
    pairs = (a.join(b, "gram").where("a < b and not (low_a = high_a and low_b = high_b and low_a = low_b)")
             .where(_sizes_fit(percent) & (_folded_distance() - F.col("radius_a") - F.col("radius_b") <= _slack(percent, F.col("n_a"), F.col("n_b"))))
             .groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("shared")).where(_prefixes_agree(percent)).select("a", "b")
             .unionByName(spread.where("low < high").select(F.col("grp").alias("a"), F.col("grp").alias("b"))))
    left, right = (placed.select(F.col("grp").alias(s), F.col("doc_id").alias(f"doc_{s}"), F.col("n").alias(f"n_{s}"),
                                 F.col("bits").alias(f"bits_{s}"), F.col("component").alias(f"component_{s}")) for s in "ab")
    rest = (pairs.join(left, "a").join(right, "b").where("component_a <> component_b").where(_close(percent))
            .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))
    found = connected_components(links.unionByName(_verified(rest, docs, size, percent)))

    classes = nodes.select(*copies, "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *copies, F.coalesce("component", "doc_id").alias("component"))
    return signed.select("doc_id", *copies).join(classes, copies, "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _named(df: DataFrame, side: str, key: str, keep: str = "") -> DataFrame:
    return df.select(*[F.col(c).alias(side if c == key else c if c == keep else f"{c}_{side}") for c in df.columns])


def _distance(a: str, b: str) -> Column:
    """Bits in which two bitmaps differ: never more than the members that only one of the sets has."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(1, BITMAP_WORDS)),
               F.bit_count(F.col(a)[0].bitwiseXOR(F.col(b)[0])))


def _least_overlap(percent: int, n_a: Column, n_b: Column) -> Column:
    """Fewest members that two linked sets have in common: percent / (100 + percent) of both sizes, rounded up."""
    return F.floor(((n_a + n_b).cast("long") * percent + 99 + percent) / (100 + percent))


def _slack(percent: int, n_a: Column, n_b: Column) -> Column:
    """Most members that only one of two linked sets can have."""
    return n_a + n_b - 2 * _least_overlap(percent, n_a, n_b)


def _prefixes_agree(percent: int) -> Column:
    """Whether two prefixes share enough members for their sets to be linked.

    Of the two prefixes, one ends first in the common order.  What it does not share with the other
    prefix is missing from the whole other set, and no more than the rest of a set's size can be.
    """
    def fits(n: Column) -> Column:
        prefix = n - F.floor((n.cast("long") * percent + 99) / 100) + 1
        return prefix - F.col("shared") <= n - _least_overlap(percent, F.col("n_a"), F.col("n_b"))

    return fits(F.col("n_a")) | fits(F.col("n_b"))


def _folded(bits: str, part: int) -> Column:
    """Every second word of a bitmap laid over each other; folded bitmaps never differ in more bits than whole ones."""
    out = F.col(bits)[part]
    for i in range(part + 2, BITMAP_WORDS, 2):
        out = out.bitwiseXOR(F.col(bits)[i])
    return out


def _folded_distance() -> Column:
    return F.bit_count(F.col("fold_0_a").bitwiseXOR(F.col("fold_0_b"))) + F.bit_count(F.col("fold_1_a").bitwiseXOR(F.col("fold_1_b")))


def _sizes_fit(percent: int) -> Column:
    return 100 * F.least("n_a", "n_b").cast("long") >= percent * F.greatest("n_a", "n_b").cast("long")


def _close(percent: int) -> Column:
    return _sizes_fit(percent) & (_distance("bits_a", "bits_b") <= _slack(percent, F.col("n_a"), F.col("n_b")))


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose whole sets are near enough; only the texts of these documents are read into sets."""
    pairs = pairs.distinct().checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    sets = docs.join(counted(ids), "doc_id").mapInArrow(
        lambda batches: _full_sets(batches, size), "doc_id long, grams array<long>").checkpoint()
    both = F.size(F.array_intersect("grams_a", "grams_b")).cast("long")
    return (pairs.join(_named(sets, "a", "doc_id"), "a").join(_named(sets, "b", "doc_id"), "b")
            .where(100 * both >= percent * (F.size("grams_a") + F.size("grams_b") - both)).select("a", "b"))


def _common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of n-grams that a large share of the documents has.

    Only shares above ``COMMON_SHARE`` within a slice count, so the list is bounded by the mean
    set size over that share.  The list only sets the order of members, not the result.
    """
    def count(batches):
        for batch in slices(batches):
            found = [s for s in shingle_sets(batch, size) if len(s)]
            if found:
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                often = n > max(2, COMMON_SHARE * batch.num_rows)
                yield pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(n[often])], ["gram", "n"])

    total = docs.count()
    rows = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(
        F.col("n") > COMMON_SHARE * total).select("gram").toPandas()
    return np.sort(rows["gram"].to_numpy(np.int64).view(np.uint64))


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _key(hashes: np.ndarray) -> int:
    """Order-free hash of a set."""
    return int(np.bitwise_xor.reduce(mix(hashes + np.uint64(7)), initial=0) + np.add.reduce(hashes) * np.uint64(3)) - 2**63


def _signatures(batches, size: int, percent: int, common: np.ndarray):
    for batch in slices(batches):
        counts, keys, prefixes, prefix_keys, bits = [], [], [], [], []
        with np.errstate(over="ignore"):
            for grams in shingle_sets(batch, size):
                n = len(grams)
                take = n - -(-percent * n // 100) + 1 if n else 0
                if len(common) and n:
                    at = np.searchsorted(common, grams)
                    last = common[np.minimum(at, len(common) - 1)] == grams
                    prefix = np.concatenate([grams[~last], grams[last]])[:take]
                else:
                    prefix = grams[:take]
                places = np.bincount((mix(grams + np.uint64(1)) & np.uint64(64 * BITMAP_WORDS - 1)).astype(np.int64),
                                     minlength=64 * BITMAP_WORDS)
                counts.append(n)
                keys.append(_key(grams))
                prefixes.append(prefix)
                prefix_keys.append(_key(prefix))
                bits.append(np.packbits((places & 1).astype(np.uint8)).view(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int32()), pa.array(keys, pa.int64()), _lists(prefixes),
             pa.array(prefix_keys, pa.int64()), _lists(bits)], ["doc_id", "n", "set_key", "prefix", "prefix_key", "bits"])


def _full_sets(batches, size: int):
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(list(shingle_sets(batch, size)))], ["doc_id", "grams"])
