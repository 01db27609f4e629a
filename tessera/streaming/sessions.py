"""Sessions of a stream: bursts of records of one key, ended by a pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.batches import read_batches, write_batch

KEY = ["topic", "key"]


def joined_sessions(pieces: DataFrame, pause: str) -> DataFrame:
    """Pieces of sessions joined where they overlap or lie at most ``pause`` apart.

    A piece is ``topic, key, session_start, session_end, records``, and so is the result. Pieces can be
    joined in any order and again with later ones: the sessions are always those of all their records.
    """
    order = Window.partitionBy(*KEY).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.col("session_start") > before + F.expr(f"INTERVAL '{pause}'"))
    return (pieces.withColumn("opened", F.when(opens, F.col("session_start")))
            .withColumn("opened", F.max("opened").over(order))
            .groupBy(*KEY, F.col("opened").alias("session_start"))
            .agg(F.max("session_end").alias("session_end"), F.sum("records").alias("records")))


def session_pieces(records: DataFrame, pause: str) -> DataFrame:
    """Sessions of a batch of records.

    Records in one slot of the length of the pause are in one session whatever else there is. So they are
    counted per slot within each task first, and a key with very many records stays small.
    """
    slots = (records.groupBy(*KEY, F.window("ts", pause)).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("records")))
    return joined_sessions(slots.drop("window"), pause)


def start_sessions(records: DataFrame, out: str, checkpoint: str, pause: str = "30 minutes",
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep the sessions of each topic and key under ``out`` as records arrive; ``read_sessions`` returns them.

    Records with equal topic, partition and offset count once, however much later a copy comes, so the
    state holds the place of every record. Nothing is too late: each batch adds the sessions of its own
    records, and late ones extend or join those there are. Records without a key are left out.
    """
    once = (records.where(F.col("key").isNotNull()).select("topic", "partition", "offset", "key", "ts")
            .dropDuplicates(["topic", "partition", "offset"]))
    merge = lambda pieces: joined_sessions(pieces, pause)
    return (once.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, n: write_batch(session_pieces(batch, pause), out, n, merge))
            .trigger(**(trigger or {"availableNow": True})).start())


def read_sessions(spark: SparkSession, out: str, pause: str = "30 minutes") -> DataFrame:
    """All sessions so far: ``topic, key, session_start, session_end, records``."""
    return joined_sessions(read_batches(spark, out), pause).select(*KEY, "session_start", "session_end", "records")
