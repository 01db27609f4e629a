"""How often a random traveller is at each node of a network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import scratch_root


def visit_shares(edges: DataFrame, node: str = "node", share: str = "share", follow: float = 0.85,
                 error: float = 0.0005) -> DataFrame:
    """The long-run share of steps spent at each node of ``edges`` (``src, dst, n``: n parallel edges).

    At each step the traveller follows an edge with chance ``follow``, each equally likely, or else moves
    to any node; where no edge leaves, to any node always. Each round moves the shares once along the
    edges, into the session's checkpoint folder, and reads back three numbers: how far the shares moved,
    the smallest one, and the total at nodes with edges. A round shrinks the distance to the result by
    ``follow`` at least, which bounds what is left; the search ends once that is below ``error`` of every
    node's share.
    """
    scratch_root(edges.sparkSession)
    links = (edges.groupBy("src", "dst").agg(F.sum("n").alias("n")))
    leaving = links.groupBy("src").agg(F.sum("n").alias("total"))
    links = links.join(leaving, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("part")).checkpoint()
    nodes = (links.select(F.explode(F.array("src", "dst")).alias("at")).distinct()
             .join(links.select(F.col("src").alias("at"), F.lit(True).alias("leaves")).distinct(), "at", "left")
             .checkpoint())
    total, leave = nodes.agg(F.count(F.lit(1)), F.count("leaves")).first()
    if not total:
        return nodes.select(F.col("at").alias(node), F.lit(0.0).alias(share))
    shares, moving = nodes.withColumn("share", F.lit(1.0 / total)), leave / total
    while True:
        arrived = (links.join(shares, links["src"] == shares["at"])
                   .groupBy("dst").agg(F.sum(follow * F.col("part") * F.col("share")).alias("arrived")))
        anywhere = (1 - follow * moving) / total
        step = (shares.join(arrived, shares["at"] == arrived["dst"], "left")
                .select("at", "leaves", (F.coalesce("arrived", F.lit(0.0)) + anywhere).alias("share"),
                        F.col("share").alias("before")).checkpoint())
        moved, least, moving = step.agg(F.sum(F.abs(F.col("share") - F.col("before"))), F.min("share"),
                                        F.coalesce(F.sum(F.when(F.col("leaves"), F.col("share"))), F.lit(0.0))).first()
        shares = step.drop("before")
        if moved * follow / (1 - follow) <= error * least:
            return shares.select(F.col("at").alias(node), F.col("share").alias(share))
