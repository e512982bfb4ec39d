"""Nearest neighbours by cosine within a group, from a saved index of text vectors.

The index cuts each large group (a ticker with many articles) into cells around pivots drawn from it.  A search
looks into the cells whose pivots are nearest to it; a group of one cell is searched in full, so its answers are exact.
Texts that repeat have equal vectors and are compared once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir
from tidemark.tables.sinks import publish, read_current

CELL_SIZE = 16_384  # vectors a cell holds on average
MOST_CELLS = 4096  # pivots of one group, some 2 MB for 64 dimensions
PROBED = 0.45  # share of a group's cells that a search looks into, at least three
BLOCK = 4096  # vectors compared at once
GROUP = ["group", "dimensions"]


def unit_vectors(rows: DataFrame, id: str, group: str, vector: Column) -> DataFrame:
    """(group, dimensions, id, vector) scaled to length 1, without rows that nothing can be compared with.

    Left out are null ids and groups, and vectors that are null, empty, all zero or have a null or non-finite element.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    kept = rows.select(F.col(group).alias("group"), F.col(id).alias("id"), vector.cast("array<double>").alias("v")).where(sound).dropna(subset=["group", "id"])

    def scaled(v: pd.Series) -> pd.Series:
        def one(x):
            x = x / np.abs(x).max()  # keeps squares in range
            return x / np.sqrt((x * x).sum())
        return v.map(one)

    unit = F.pandas_udf(scaled, "array<double>")
    return kept.select("group", F.size("v").alias("dimensions"), "id", unit("v").alias("vector"))


def choose_pivots(vectors: DataFrame, cell_size: int = CELL_SIZE) -> DataFrame:
    """(group, dimensions, cell, pivot): one cell for a small group, else one for every ``cell_size`` vectors, at most ``MOST_CELLS``."""
    sizes = vectors.groupBy(*GROUP).agg(F.least(F.ceil(F.count("*") / cell_size), F.lit(MOST_CELLS)).cast("int").alias("cells"))
    drawn = vectors.withColumn("cell", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.xxhash64("vector"), "id")) - 1).where(F.col("cell") < MOST_CELLS)
    return drawn.join(sizes, GROUP).where("cell < cells").select(*GROUP, "cell", F.col("vector").alias("pivot"))


def in_cells(vectors: DataFrame, pivots: DataFrame, probed: float = 0.0) -> DataFrame:
    """``vectors`` with the cell of the nearest pivot; with ``probed``, one row for each of that share of the group's cells, at least three."""
    blocks = vectors.groupBy(*GROUP).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = vectors.join(blocks, GROUP).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks")
    # the aliases tell both sides' columns apart where they come from one table
    spread = pivots.join(blocks, GROUP).select(*[F.col(c).alias(c) for c in GROUP], "cell", "pivot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    columns, schema = vectors.columns, vectors.schema.simpleString()[len("struct<"):-1] + ",cell:int"

    def nearest(rows: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or near.empty:
            return pd.DataFrame({c: [] for c in [*columns, "cell"]})
        wanted = min(len(near), max(3, int(np.ceil(probed * len(near))))) if probed else 1
        likeness = np.stack(rows["vector"]) @ np.stack(near["pivot"]).T
        best = np.argsort(-likeness, axis=1, kind="stable")[:, :wanted]
        out = rows.iloc[np.repeat(np.arange(len(rows)), wanted)][columns].copy()
        out["cell"] = near["cell"].to_numpy()[best.reshape(-1)]
        return out

    return dealt.groupBy(*GROUP, "block").cogroup(spread.groupBy(*GROUP, "block")).applyInPandas(nearest, schema)


def neighbours(searches: DataFrame, members: DataFrame, pivots: DataFrame, k: int = 5, probed: float = PROBED) -> DataFrame:
    """(id, rank, other_id, similarity): the ``k`` most similar members of each search's own group, itself left out.

    ``searches`` are ``unit_vectors``, ``members`` those in their cells.  Equal similarities (to 12 decimals): the smaller id.
    """
    same = F.xxhash64(*GROUP, "vector")
    # no search needs more than the first k + 1 ids of equal vectors
    firsts = members.withColumn("same", same).withColumn("n", F.row_number().over(Window.partitionBy("same", *GROUP, "cell").orderBy("id"))).where(F.col("n") <= k + 1)
    distinct = firsts.groupBy("same", *GROUP, "cell").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_list("id")).alias("ids"))
    asked = searches.withColumn("same", same)
    texts = in_cells(asked.dropDuplicates(["same"]).select(*GROUP, F.col("same").alias("id"), "vector"), pivots, probed)

    # a cell's searches and members meet in blocks, so that a crowded cell is no single task
    blocks = lambda rows, name: rows.groupBy(*GROUP, "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = blocks(texts, "a").join(blocks(distinct, "b"), [*GROUP, "cell"])
    pick = lambda column, count: F.pmod(column, F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = texts.join(sizes, [*GROUP, "cell"]).select(*GROUP, "cell", "id", "vector", pick(F.col("id"), "a").alias("x"), every("b").alias("y"))
    right = distinct.join(sizes, [*GROUP, "cell"]).select(*GROUP, "cell", "ids", "vector", every("a").alias("x"), pick(F.col("same"), "b").alias("y"))
    kind = members.schema["id"].dataType.simpleString()

    def best(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"same": [], "other_id": [], "similarity": []})
        other, ids = np.repeat(np.arange(len(b)), b["ids"].map(len)), np.concatenate(b["ids"].to_numpy())
        order = np.argsort(ids, kind="stable")
        other, ids = other[order], ids[order]
        likeness = np.round(np.stack(a["vector"]) @ np.stack(b["vector"]).T, 12)[:, other]
        found = min(k + 1, len(ids))
        # the found-th best likeness of each row bounds what can be among its best; ties go to the smaller id
        bound = np.partition(likeness, -found, axis=1)[:, -found, None]
        row, column = np.nonzero(likeness >= bound)
        top = pd.DataFrame({"same": a["id"].to_numpy()[row], "other_id": ids[column], "similarity": likeness[row, column]})
        return top.sort_values(["same", "similarity", "other_id"], ascending=[True, False, True]).groupby("same").head(found)

    keys = [*GROUP, "cell", "x", "y"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(best, f"same long, other_id {kind}, similarity double")
    order = Window.partitionBy("same").orderBy(F.desc("similarity"), "other_id")
    lists = (pairs.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
             .groupBy("same").agg(F.array_sort(F.collect_list(F.struct("n", "other_id", "similarity"))).alias("found")))
    others = F.slice(F.filter("found", lambda f: f["other_id"] != F.col("id")), 1, k)
    return asked.select("id", "same").join(lists, "same").select("id", F.posexplode(others).alias("at", "f")).select(
        "id", (F.col("at") + 1).alias("rank"), F.col("f.other_id"), F.col("f.similarity"))


def hashed_words(text: Column, dimensions: int = 256) -> Column:
    """A simple text vector: words counted by hash, with signs so that clashes cancel out on average."""
    def count(texts: pd.Series) -> pd.Series:
        def one(hashes):
            out = np.zeros(dimensions)
            np.add.at(out, np.asarray(hashes, np.int64) % dimensions, np.where(np.asarray(hashes, np.int64) >> 32 & 1, 1.0, -1.0))
            return out
        return texts.map(one)

    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.pandas_udf(count, "array<double>")(F.transform(words, lambda w: F.xxhash64(w)))


class NewsIndex:
    """A saved index of articles that can be searched and added to.

    ``encode`` turns the text column into vectors, or passes ready ones on; any column expression will do, so models
    can be exchanged.  All articles of one index have to come from the same one.
    """

    def __init__(self, spark: SparkSession, folder: str, encode: Callable[[Column], Column] = hashed_words):
        self.spark, self.folder, self.encode = spark, folder.rstrip("/"), encode

    def vectors(self, articles: DataFrame) -> DataFrame:
        """Unit vectors of articles (id, ticker, text)."""
        return unit_vectors(articles.select("id", "ticker", self.encode(F.col("text")).alias("v")), "id", "ticker", F.col("v"))

    def members(self) -> DataFrame:
        return read_current(self.spark, f"{self.folder}/members")

    def pivots(self) -> DataFrame:
        return read_current(self.spark, f"{self.folder}/pivots")

    def add(self, articles: DataFrame, cell_size: int = CELL_SIZE) -> None:
        """Add articles by id; a known id is replaced, also where the new text gives no vector.

        Of an id that occurs more than once in ``articles`` one row counts.  Cells are drawn when a group first appears; build a new
        index once groups have grown many times over.
        """
        checkpoint_dir(self.spark)
        articles = articles.dropDuplicates(["id"])
        new = self.vectors(articles).checkpoint()
        old = self.members()
        pivots = choose_pivots(new, cell_size)
        if old is not None:
            known = self.pivots()
            pivots = known.unionByName(pivots.join(known.select(*GROUP).distinct(), GROUP, "left_anti"))
        pivots = self.spark.read.parquet(publish(pivots, f"{self.folder}/pivots"))
        placed = in_cells(new, pivots)
        if old is not None:
            placed = old.join(articles.select("id"), "id", "left_anti").unionByName(placed)
        publish(placed, f"{self.folder}/members")

    def search(self, articles: DataFrame, k: int = 5, probed: float = PROBED) -> DataFrame:
        """(id, rank, other_id, similarity) of the ``k`` nearest saved articles of the same ticker."""
        return neighbours(self.vectors(articles), self.members(), self.pivots(), k, probed)
