"""Running word counts over a text topic.

Counts never expire: state grows with the vocabulary and lives in the checkpoint's state store,
so a restarted query resumes both its offsets and its counts. Sinks write one folder per
micro-batch id, replacing it if a batch is replayed after a failure, so output is idempotent per
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import lower_word_runs, split_word_tokens
from tessera.streaming.batches import latest, read_batches, write_batch
from tessera.streaming.topics import publish_batch


def word_count_updates(records: DataFrame) -> DataFrame:
    """Running count per word; words are the lower-cased value split at non-word runs, keeping a
    leading empty word. Null values are skipped."""
    words = records.where(F.col("value").isNotNull()).select(F.explode(split_word_tokens(F.col("value"))).alias("word"))
    return words.groupBy("word").count()


def word_count_totals(records: DataFrame) -> DataFrame:
    """Running count per word; words are runs of ASCII word characters of the lower-cased value."""
    words = records.where(F.col("value").isNotNull()).select(F.explode(lower_word_runs(F.col("value"))).alias("word"))
    return words.groupBy("word").count()


def windowed_word_counts(records: DataFrame, window: str = "1 hour", lateness: str = "3 hours") -> DataFrame:
    """Word counts per ``window`` of record time. Records later than ``lateness`` behind the newest
    record time seen are dropped, and windows older than that are closed and leave the state."""
    words = (records.where(F.col("value").isNotNull()).withWatermark("ts", lateness)
             .select("ts", F.explode(lower_word_runs(F.col("value"))).alias("word")))
    return (words.groupBy(F.window("ts", window).alias("w"), "word").count()
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"))


def topic_counts(records: DataFrame) -> DataFrame:
    """Running number of records per topic and partition, redelivered copies included."""
    return records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))


def start_topic_counts(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit the whole per-topic, per-partition record count table after each batch."""
    return _run(topic_counts(records), "complete", out, checkpoint, trigger)


def _run(counts: DataFrame, mode: str, out: str, checkpoint: str, trigger: dict | None,
         keys: list[str] | None = None) -> StreamingQuery:
    """Store what each batch emits; with ``keys``, of old batches only the latest row per key is kept on."""
    reduced = (lambda rows: latest(rows, keys)) if keys else None
    writer = (counts.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, n: write_batch(batch, out, n, reduced)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _as_records(counts: DataFrame) -> DataFrame:
    return counts.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value"))


def start_word_count_updates(records: DataFrame, out: str | None, checkpoint: str, trigger: dict | None = None,
                             topic: str = "word-counts", partitions: int = 8, kafka_topic: str | None = None,
                             kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Emit each batch's changed words as records ``key`` (the word) and ``value`` (count as text).

    Records are added to ``topic`` in the topic folder ``out``, where other streams can subscribe to
    them; all records of a word lie in one of its ``partitions``, the latest with the largest offset. Or, with ``kafka_options``, go straight to the Kafka topic ``kafka_topic``, whose sink takes updates as they are.
    """
    counts = word_count_updates(records)
    if kafka_options is not None:
        return (_as_records(counts).writeStream.outputMode("update").format("kafka").options(**kafka_options)
                .option("topic", kafka_topic).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())
    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, n: publish_batch(_as_records(batch), out, topic, n, partitions))
            .trigger(**(trigger or {"availableNow": True})).start())


def start_latest_counts(updates: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow a topic of word-count updates: emit the latest record of each word that changed."""
    last = F.max(F.struct("offset", "partition", F.col("value").cast("bigint").alias("count"))).alias("last")
    followed = (updates.groupBy(F.col("key").alias("word")).agg(last)
                .select("word", "last.count", "last.partition", "last.offset"))
    return _run(followed, "update", out, checkpoint, trigger, ["word"])


def start_word_count_totals(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit the whole ``word, count`` table after each batch."""
    return _run(word_count_totals(records), "complete", out, checkpoint, trigger)


def start_windowed_word_counts(records: DataFrame, out: str, checkpoint: str, window: str = "1 hour",
                               lateness: str = "3 hours", trigger: dict | None = None,
                               mode: str = "update") -> StreamingQuery:
    """Emit (window, word) counts.

    ``update``: every batch emits the counts that changed, one folder per batch, so the newest row
    per (window, word) is the count so far, also for windows still open. ``append``: a window's
    counts are emitted once, after the watermark passes its end, to Parquet files written exactly
    once; windows still open when the input pauses are emitted when later records close them.
    """
    counts = windowed_word_counts(records, window, lateness)
    if mode == "append":
        return (counts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start(out))
    return _run(counts, "update", out, checkpoint, trigger, ["window_start", "window_end", "word"])


def latest_updates(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The last emitted row per key across all batches of ``out``."""
    return latest(read_batches(spark, out), keys)


def latest_table(spark: SparkSession, out: str) -> DataFrame:
    """The table emitted by the last batch of ``out``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [int(s.getPath().getName()[6:]) for s in fs.listStatus(folder) if s.getPath().getName().startswith("batch=")]
    return spark.read.parquet(f"{out}/batch={max(batches)}")
