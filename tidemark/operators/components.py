"""Connected components of a graph given by its edges, for graphs larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of an edge list.

    ``edges`` has the columns a and b of one orderable type; direction, repeats and loops do
    not matter and edges with a null end are left out.  Returns (node, component), a row for
    each node that has an edge to another one; an empty edge list gives no rows.

    Each round links every node's larger neighbours to the smallest one it sees, then does
    the same for its smaller neighbours, until no edge changes.  Both steps are grouped
    minimums and a join, so a node with very many neighbours is never gathered in one place,
    and the number of rounds grows with the logarithm of the longest chain.  Rounds are cut
    off with checkpoint(), which outlives lost executors.
    """
    checkpoint_dir(edges.sparkSession)
    # every edge is kept as (a > b)
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while (now := _state(edges)) != state:
        state = now
        if not now[0]:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint())
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and order-free fingerprint of the edges, which stay the same once nothing moves."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
