"""Moving text between files and topics as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.topics import publish_batch


def watch_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they arrive in ``folder``; each new file is read once.

    Lines end at a line feed, and one carriage return before it belongs to the ending.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.regexp_replace("value", "\r\\z", "").alias("line"))


def start_files_to_topic(spark: SparkSession, folder: str, topic_path: str, topic: str, checkpoint: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every arriving line to a topic folder as a record with a null key."""
    lines = watch_lines(spark, folder, max_files_per_trigger)
    records = lines.select(F.lit(None).cast("string").alias("key"), F.col("line").alias("value"))
    return (records.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, n: publish_batch(batch, topic_path, topic, n))
            .trigger(**(trigger or {"availableNow": True})).start())


def start_topic_to_files(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the value of every record with a value to text files in ``folder``."""
    values = records.where(F.col("value").isNotNull()).select("value")
    return (values.writeStream.format("text").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(folder))


def start_copy(records: DataFrame, folder: str, checkpoint: str, columns: list[str],
               trigger: dict | None = None) -> StreamingQuery:
    """Append the chosen columns of every record to Parquet files in ``folder`` (exactly once)."""
    return (records.select(*columns).writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(folder))
