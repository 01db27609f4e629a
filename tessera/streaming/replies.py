"""Records of one topic matched with those of another that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_START, _REPLY, _END = 0, 1, 2


def replies(events: DataFrame, lines: DataFrame, within: str = "24 hours", prefix: str = "user-", slot: str = "1 hour") -> DataFrame:
    """For every event with a key, how many lines reply to it and when the first does.

    A line replies if its key is ``prefix`` and the event's key, and its time the same or later by at most
    ``within``. Both tables hold each record once. Returns ``partition, offset, key, ts`` of the event,
    ``replies`` and ``first_reply``.

    Pairs are never formed. Lines are counted in order of time, and an event takes the count at its end
    less that at its start. The order is built in slots: within a slot of a key record by record, across
    slots from their totals. So a key with a large share of all records spreads over its slots.
    """
    line = (lines.where(F.col("key").startswith(prefix))
            .select(F.substring("key", len(prefix) + 1, 1 << 30).alias("key"), F.col("ts").alias("at"),
                    F.lit(_REPLY).alias("kind"), F.lit(None).cast("struct<partition:int,offset:bigint,ts:timestamp>").alias("event")))
    event = F.struct(F.col("partition").cast("int").alias("partition"), F.col("offset").cast("bigint").alias("offset"), "ts")
    bounds = F.explode(F.array(F.struct(F.col("ts").alias("at"), F.lit(_START).alias("kind")),
                               F.struct((F.col("ts") + F.expr(f"INTERVAL '{within}'")).alias("at"), F.lit(_END).alias("kind"))))
    marks = (events.where(F.col("key").isNotNull()).select("key", event.alias("event"), bounds.alias("bound"))
             .select("key", "bound.at", "bound.kind", "event"))
    is_line = F.col("kind") == _REPLY
    points = line.unionByName(marks).withColumn("slot", F.window("at", slot)["start"])

    rows = Window.unboundedPreceding
    in_slot = Window.partitionBy("key", "slot")
    upto = F.count(F.when(is_line, 1)).over(in_slot.orderBy("at", "kind").rowsBetween(rows, 0))
    following = F.min(F.when(is_line, F.col("at"))).over(in_slot.orderBy(F.desc("at"), F.desc("kind")).rowsBetween(rows, 0))
    placed = points.withColumn("upto", upto).withColumn("following", following).where(~is_line)

    slots = points.groupBy("key", "slot").agg(F.count(F.when(is_line, 1)).alias("lines"), F.min(F.when(is_line, F.col("at"))).alias("first"))
    of_key = Window.partitionBy("key")
    before = F.coalesce(F.sum("lines").over(of_key.orderBy("slot").rowsBetween(rows, -1)), F.lit(0))
    after = F.min("first").over(of_key.orderBy(F.desc("slot")).rowsBetween(rows, -1))
    slots = slots.select("key", "slot", before.alias("before"), after.alias("after"))

    at = lambda kind, value: F.max(F.when(F.col("kind") == kind, value))
    count = F.col("before") + F.col("upto")
    return (placed.join(slots, ["key", "slot"]).groupBy("key", "event")
            .agg((at(_END, count) - at(_START, count)).alias("replies"),
                 at(_START, F.coalesce("following", "after")).alias("next"))
            .select("event.partition", "event.offset", "key", "event.ts", "replies",
                    F.when(F.col("replies") > 0, F.col("next")).alias("first_reply")))
