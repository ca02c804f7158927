"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import join_few, written


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Every node's larger (or else not larger) neighbours, linked to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    side = both if larger else both.where("b < a")
    smallest = side.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = join_few(side.where("b > a") if larger else side, smallest, ["a"])
    found = linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        found = found.unionByName(smallest.select("a", F.col("least").alias("b")))
    return found.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that every ``node`` of the edges ``a``-``b`` is linked with.

    Alternates between linking nodes' larger and smaller neighbours to the smallest
    node around them until every component is a star, which takes about as many rounds as the
    logarithm of the longest chain. Nodes without edges to others don't appear.
    """
    # Each round starts from plain files: checkpoints keep what Spark's optimizer inferred in the rounds before, which multiplies.
    current = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        before, mark = mark, tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == before or not mark[0]:
            break
        current = written(_to_smallest(_to_smallest(current, larger=True), larger=False), "links")
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
