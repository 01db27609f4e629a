"""Connected components over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node, component``, its smallest reachable node id.

    ``links`` has two columns of one type, ``a`` and ``b``; direction, repeats and self-links don't matter.
    Nodes without a link to another node aren't returned. Each round hangs a node's larger
    neighbours, then its smaller ones, under the smallest node it sees, until every node points
    straight at its root. Rounds grow with the logarithm of the longest chain, and a node with very
    many links is only ever a join key, which adaptive execution splits.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                   .where("node > to").distinct(), "links")
    seen = _signature(edges)
    while seen[0]:
        both = edges.union(edges.select("to", "node"))
        lowest = both.groupBy("node").agg(F.min("to").alias("low")).withColumn("low", F.least("node", "low"))
        upper = (both.join(lowest, "node").where("to > node")
                 .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        lowest = upper.groupBy("node").agg(F.min("to").alias("low"))
        lower = (upper.join(lowest, "node").where("to > low")
                 .select(F.col("to").alias("node"), F.col("low").alias("to")))
        edges = stored(lower.union(lowest).distinct(), "links")
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    return (edges.select("node", F.col("to").alias("component"))
            .union(edges.select("to", "to").distinct()))
