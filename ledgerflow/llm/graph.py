"""Connected components of very large edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.scratch import Scratch


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(node, component)`` for every node of the edges ``(u, v)``; a component is its least node.

    Large-star and small-star contraction: every node links its neighbours to the least of them
    until only stars remain. Each round is a partial aggregation and an equi-join, the number of
    rounds grows with the logarithm of the longest path, and no node's neighbours are gathered.
    """
    edges = scratch.keep(edges.select("u", "v").where("u <> v").distinct(), "edges")
    seen = _mark(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        after = scratch.keep(small.select("e.u", "e.v").where("u <> v").distinct(), "edges")
        scratch.drop(edges)
        edges, before, seen = after, seen, _mark(after)
        if seen == before:
            break
    hubs = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(hubs)
