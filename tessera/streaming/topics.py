"""Folder-backed topics: publishing batches of records and subscribing to them as a stream."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import RECORDS
from tessera.workspace import is_file, move, path_exists

# monotonically_increasing_id() keeps a row's position within its task in the low 33 bits.
_ROW_IN_TASK = (1 << 33) - 1


def _records(df: DataFrame, topic: str, key: Column, value: Column, partitions: int | None) -> DataFrame:
    keyed = df.select(key.cast("string").alias("key"), value.cast("string").alias("value"))
    if partitions:
        keyed = keyed.repartition(partitions, F.coalesce(F.col("key"), F.xxhash64("value").cast("string")))
    return keyed.select(F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
                        (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_TASK))).alias("row"),
                        "key", "value", F.current_timestamp().alias("ts"))


def publish(df: DataFrame, path: str | None, topic: str, key: Column | None, value: Column,
            partitions: int | None = None, kafka_options: dict[str, str] | None = None) -> None:
    """Append the rows of ``df`` to the topic folder ``path`` as string key/value records.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and friends) the records go to the Kafka
    topic instead, and the broker assigns partitions and offsets.

    Records go to the partition of the task that writes them (with ``partitions``, records are
    first hashed by key into that many partitions, so equal keys share one, and records without a key
    are spread by their value). Offsets continue
    from the partition's last stored offset and are dense within each publish. The write is one
    Spark job with an atomic commit, so a retried task never leaves duplicates.
    """
    spark = df.sparkSession
    if kafka_options is not None:
        (df.select((key if key is not None else F.lit(None)).cast("string").alias("key"),
                   value.cast("string").alias("value"))
         .write.format("kafka").options(**kafka_options).option("topic", topic).save())
        return
    records = _records(df, topic, key if key is not None else F.lit(None), value, partitions)
    base = _next_offsets(spark, path, topic)
    if base:
        start = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in base.items() for x in kv]),
                                        F.col("partition")), F.lit(0))
    else:
        start = F.lit(0)
    out = records.select("topic", "partition", (start + F.col("row")).cast("bigint").alias("offset"),
                         "key", "value", "ts")
    out.write.mode("append").parquet(path)


def publish_batch(records: DataFrame, path: str, topic: str, batch_id: int, partitions: int | None = None) -> None:
    """Add one micro-batch of ``key, value`` rows to the topic folder ``path``, once.

    With ``partitions``, records are hashed by key into that many partitions, the same in every batch.

    Offsets start at ``batch_id`` times 2^33, so they rise from batch to batch and are unique per
    partition. The batch is written aside and appears under its final name in one step. A replay of
    a batch that is already there changes nothing, so subscribers neither lose nor repeat records.
    """
    spark, target = records.sparkSession, f"{path}/batch={batch_id}"
    if path_exists(spark, target):
        return
    staged = f"{path}/_staged/{uuid.uuid4().hex}"
    row = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_TASK))
    if partitions:
        records = records.repartition(partitions, "key")
    (records.select(F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
                    (F.lit(batch_id * (_ROW_IN_TASK + 1)).cast("bigint") + row).alias("offset"),
                    F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                    F.current_timestamp().alias("ts"))
     .write.parquet(staged))
    move(spark, staged, target)


def publish_lines(lines: DataFrame, path: str | None, topic: str, column: str = "line",
                  kafka_options: dict[str, str] | None = None) -> None:
    """Publish every line holding a character above U+0020 as a record with no key.

    Empty lines and lines of only spaces, tabs or other control characters are skipped; the value
    keeps its spaces. (Spark's ``trim`` would leave tabs, so the test is a pattern instead.)
    """
    kept = lines.where(F.col(column).rlike(r"[^\x00-\x20]"))
    publish(kept, path, topic, None, F.col(column), kafka_options=kafka_options)


def _next_offsets(spark: SparkSession, path: str, topic: str) -> dict[int, int]:
    """Next free offset per partition: one small row per partition, read back to the driver."""
    if not path_exists(spark, path):
        return {}
    stored = spark.read.schema(RECORDS).parquet(path)
    rows = stored.where(F.col("topic") == topic).groupBy("partition").agg(F.max("offset").alias("m")).collect()
    return {r["partition"]: r["m"] + 1 for r in rows if r["m"] is not None}


def read_topic(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """A topic folder (or record table) read as a batch."""
    records = spark.read.schema(RECORDS).parquet(path).select(*RECORDS.names)
    return records.where(F.col("topic") == topic) if topic else records


def subscribe(spark: SparkSession, path: str, topic: str | None = None, max_files_per_trigger: int | None = None,
              kafka_options: dict[str, str] | None = None) -> DataFrame:
    """A topic as a stream of records from the earliest one.

    ``path`` is a topic folder, or a single record file; new files are picked up as they arrive.
    With ``kafka_options`` (``kafka.bootstrap.servers`` and friends) the records come from Kafka
    instead, with key and value read as text.
    """
    if kafka_options is not None:
        raw = (spark.readStream.format("kafka").options(**kafka_options)
               .option("subscribe", topic).option("startingOffsets", "earliest").load())
        return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts"))
    reader = spark.readStream.schema(RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, pattern = _folder_and_pattern(spark, path)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    records = reader.parquet(folder).select(*RECORDS.names)
    return records.where(F.col("topic") == topic) if topic else records


def _folder_and_pattern(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A stream reads folders; a single file is read as its folder filtered to its name."""
    path = path.rstrip("/")
    if is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return folder, name
    return path, None
