"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that isn't its component's smallest.

    ``edges`` has the columns ``a`` and ``b``.  Nodes are alternately linked to the
    smallest neighbour of their neighbours (large star) and their smaller neighbours to
    the smallest of them (small star), until every component is one star.  That takes
    about log(n) steps even for long chains, and the edges never grow in number.
    """
    def nearest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least"))

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = checkpointed(tidy(edges.select("a", "b")))
    seen = state(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        large = checkpointed(tidy(large))
        near = nearest(large)
        small = large.join(near, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = checkpointed(tidy(small.unionByName(near.select("a", F.col("least").alias("b")))))
        before, seen = seen, state(edges)
        if before == seen:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
