"""Connected components of a graph given as an edge table, for near-duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.sources.store import detach


def _star(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest of them.

    With `smaller_only` a node gathers its smaller neighbours and itself, else it moves its larger
    neighbours.  Minima are combined before the shuffle, and a node with very many neighbours
    meets only its one minimum, so no task holds a whole neighbourhood.
    """
    if smaller_only:
        near = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        lowest = near.groupBy("node").agg(F.min("other").alias("low"))
        moved = near.join(lowest, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        moved = moved.union(lowest.select("node", "low"))
    else:
        near = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
        near = near.union(near.select("other", "node"))
        lowest = near.groupBy("node").agg(F.min("other").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        moved = near.filter("other > node").join(lowest, "node").select("other", "low")
    return moved.toDF("a", "b").filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (two long columns, any order, repeats allowed).

    A component is named by its smallest node.  Alternating star contractions halve the paths in
    each round, so the number of rounds grows with the logarithm of the longest path.  Each round
    is checkpointed to the shared folder; nothing is collected but one count and checksum.
    """
    a, b = edges.columns
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
    edges = detach(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = now
        edges = detach(_star(_star(edges, False), True))
