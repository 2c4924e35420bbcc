"""Connected components of an undirected graph, by repeated contraction.

In every round each node joins the neighbour that a random order puts first, and the
edges are redrawn between the joined nodes.  Chains and stars alike shrink by a
constant factor a round, so the number of rounds grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.session import written


def broadcast_if_small(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``rows``, which must be cheap to count and narrow, marked for broadcast if there are at most ``most``."""
    return F.broadcast(rows) if rows.count() <= most else rows


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; nodes of a component share their root."""
    edges = written(edges.select("a", "b").where("a != b").distinct())
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(rounds)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min_by("b", F.xxhash64("b", F.lit(turn)))
        near = both.groupBy("a").agg(first.alias("next"))
        joins = F.when(F.xxhash64("next", F.lit(turn)) < F.xxhash64("a", F.lit(turn)), F.col("next")).otherwise(F.col("a"))
        parents = written(near.select(F.col("a").alias("node"), joins.alias("root")))
        rounds.append(parents)
        left = parents.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        right = parents.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        moved = edges.join(left, "a").join(right, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = written(moved.where("a != b").distinct())
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = written(rounds.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")))
    return roots
