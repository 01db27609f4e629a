"""Fewest hops from one node over a directed edge list, by breadth-first joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import scratch_root


def fewest_legs(edges: DataFrame, start: str, src: str = "src", dst: str = "dst",
                node: str = "node", hops: str = "hops", max_rounds: int | None = None) -> DataFrame:
    """Every node reachable from ``start`` with the fewest edges on a path to it (``start`` has 0).

    Level-synchronous search: each round joins the newest frontier to the edges and keeps the
    nodes not reached before (an anti join). Edges are deduplicated once and reused. Each round's
    new nodes are checkpointed to the session's checkpoint folder, so the lineage stays one round
    deep and a lost executor recomputes at most one round. The loop ends when a round adds nothing;
    it runs at most as many rounds as the longest shortest path.
    """
    spark = edges.sparkSession
    scratch_root(spark)
    links = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull())
             .distinct()
             .checkpoint())
    reached = spark.range(1).select(F.lit(start).alias(node), F.lit(0).alias(hops))
    frontier = reached
    level = 0
    while max_rounds is None or level < max_rounds:
        level += 1
        step = (frontier.join(links, frontier[node] == links["a"])
                .select(F.col("b").alias(node)).distinct()
                .join(reached, node, "left_anti")
                .withColumn(hops, F.lit(level)))
        step = step.checkpoint()
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        frontier = step
    return reached
