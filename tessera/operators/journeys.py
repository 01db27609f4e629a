"""The earliest arrival at every node, where each edge can be taken at one moment only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import stored


def earliest_arrivals(trips: DataFrame, start: str, moment: int, first_span: int, growth: int = 4) -> DataFrame:
    """``node, at``: the earliest time one can be at each node, being at ``start`` at ``moment``.

    ``trips`` has ``src, dst, leave, arrive``, times as whole numbers and none arriving before it leaves. A
    trip can be taken by whoever is at its ``src`` when it leaves; changing takes no time. Nodes out of
    reach aren't returned.

    A journey takes its trips in order of time, so they are read in spans of time, each ``growth`` times
    as long as the one before. In a span, rounds of joins go on until no arrival improves. The search ends
    once every node was reached before the next span begins. So a table of many years is mostly read
    only as far as its first weeks. Trips are stored in order of time; what is known of the nodes, one row
    each, is stored in every round.
    """
    spark = trips.sparkSession
    soonest = trips.where(F.col("leave") >= moment).groupBy("src", "dst", "leave").agg(F.min("arrive").alias("arrive"))
    trips = stored(soonest.repartitionByRange("leave").sortWithinPartitions("leave"), "trips")
    others, last = trips.agg(F.count_distinct(F.when(F.col("dst") != start, F.col("dst"))), F.max("leave")).first()
    known = spark.range(1).select(F.lit(start).alias("node"), F.lit(moment).cast("long").alias("at"))
    begin, span = moment, first_span
    while last is not None and begin <= last:
        current = trips.where((F.col("leave") >= begin) & (F.col("leave") < begin + span))
        known = known.select("node", "at", F.lit(True).alias("fresh"))
        while True:
            taken = (current.join(known.where("fresh"), F.col("src") == F.col("node")).where(F.col("leave") >= F.col("at"))
                     .groupBy("dst").agg(F.min("arrive").alias("at"))
                     .select(F.col("dst").alias("node"), "at", F.lit(None).cast("long").alias("before")))
            better = F.col("before").isNull() | (F.col("at") < F.col("before"))
            known = stored(known.select("node", "at", F.col("at").alias("before")).union(taken)
                           .groupBy("node").agg(F.min("at").alias("at"), F.min("before").alias("before"))
                           .select("node", "at", better.alias("fresh")), "reached")
            if known.where("fresh").isEmpty():
                break
        begin, span = begin + span, span * growth
        if known.where(F.col("at") <= begin).count() == others + 1:
            break
    return known.select("node", "at")
