"""Triangles in a network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import stored


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``node, degree, triangles`` for every node of an undirected network without repeated edges (``a < b``).

    Each edge is directed from the end with fewer neighbours to the one with more, ties by name. Then no
    node has more than the square root of twice the number of edges going out, even one linked to all
    others. A triangle is two edges out of one node whose ends are linked, and is found exactly once.
    """
    edges = stored(edges.select("a", "b"), "edges")
    degrees = edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    end = lambda side: degrees.select(F.col("node").alias(side), F.struct("degree", "node").alias(f"{side}_end"))
    ranked = edges.join(end("a"), "a").join(end("b"), "b")
    directed = stored(ranked.select(F.least("a_end", "b_end").alias("low"), F.greatest("a_end", "b_end").alias("high")), "edges")
    forks = (directed.select("low", F.col("high").alias("one"))
             .join(directed.select("low", F.col("high").alias("two")), "low").where(F.col("one") < F.col("two")))
    closed = directed.select(F.col("low").alias("one"), F.col("high").alias("two"))
    corners = F.explode(F.array("low.node", "one.node", "two.node")).alias("node")
    found = forks.join(closed, ["one", "two"]).select(corners).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    return (degrees.join(found, "node", "left")
            .select("node", "degree", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))
