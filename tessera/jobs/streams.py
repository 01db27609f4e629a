"""Stream jobs over topics. Each job runs its streaming query until the available records are
consumed (an ``availableNow`` trigger, so it can be restarted from its checkpoint later) and
returns what the query produced, read back from its sink. ``max_files_per_trigger`` limits a
micro-batch to that many record files, so that a large backlog is worked off in steps that each keep
their progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import read_lines, read_table
from tessera.streaming import publish, read_topic, subscribe
from tessera.streaming import publish_lines as publish_non_blank_lines
from tessera.streaming import archive, frequent, relay, sessions, wordcount
from tessera.streaming.replies import replies
from tessera.workspace import fresh_path

# Where the topic records of a table folder are kept, and the text topic's name.
RECORD_TABLE = "topic_records"
TEXT_TOPIC = "word-lines"


def _records_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{RECORD_TABLE}.parquet"


def _await(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def publish_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes every text line to a new topic keyed by its line id; returns the topic's records."""
    topic = fresh_path(spark, "lines_by_id")
    lines = read_table(spark, folder, "text_lines")
    publish(lines, topic, "lines", F.col("line_id"), F.col("line"))
    return read_topic(spark, topic).select("key", "value")


def publish_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes every non-blank line, untrimmed and without a key; returns the topic's records."""
    topic = fresh_path(spark, "lines")
    publish_non_blank_lines(read_table(spark, folder, "text_lines"), topic, "lines")
    return read_topic(spark, topic).select("key", "value")


def subscribe_records(spark: SparkSession, folder: str, topic: str = "events",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumes one topic of the record table into Parquet files, with progress in a checkpoint."""
    out = fresh_path(spark, f"subscribe_{topic}")
    records = subscribe(spark, _records_path(folder), topic, max_files_per_trigger)
    _await(relay.start_copy(records, f"{out}/records", f"{out}/checkpoint", ["partition", "offset", "key", "value"]))
    return spark.read.parquet(f"{out}/records")


def stream_word_count_updates(spark: SparkSession, folder: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts of the text topic; returns the last update emitted per word."""
    out = fresh_path(spark, "word_updates")
    records = subscribe(spark, _records_path(folder), TEXT_TOPIC, max_files_per_trigger)
    _await(wordcount.start_word_count_updates(records, f"{out}/updates", f"{out}/checkpoint"))
    return wordcount.latest_updates(spark, f"{out}/updates", ["key"]).select("key", "value")


def stream_word_count_totals(spark: SparkSession, folder: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole running word-count table of the text topic; returns the table of the last batch."""
    out = fresh_path(spark, "word_totals")
    records = subscribe(spark, _records_path(folder), TEXT_TOPIC, max_files_per_trigger)
    _await(wordcount.start_word_count_totals(records, f"{out}/totals", f"{out}/checkpoint"))
    return wordcount.latest_table(spark, f"{out}/totals")


def stream_windowed_word_counts(spark: SparkSession, folder: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly word counts of the text topic by record time, with a 3-hour lateness allowance;
    returns the last count emitted per (window, word)."""
    out = fresh_path(spark, "word_windows")
    records = subscribe(spark, _records_path(folder), TEXT_TOPIC, max_files_per_trigger)
    _await(wordcount.start_windowed_word_counts(records, f"{out}/windows", f"{out}/checkpoint"))
    return wordcount.latest_updates(spark, f"{out}/windows", ["window_start", "window_end", "word"])


def frequent_stream_words(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The 100 most frequent words of the text topic, from sketches that don't grow with the vocabulary."""
    out = fresh_path(spark, "frequent_words")
    records = subscribe(spark, _records_path(folder), TEXT_TOPIC, max_files_per_trigger)
    _await(frequent.start_frequent_words(records, f"{out}/sketches", f"{out}/checkpoint"))
    return frequent.frequent_words(spark, f"{out}/sketches")


def stream_topic_counts(spark: SparkSession, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running record counts per topic and partition over every record; returns the last table."""
    out = fresh_path(spark, "topic_counts")
    records = subscribe(spark, _records_path(folder), None, max_files_per_trigger)
    _await(wordcount.start_topic_counts(records, f"{out}/counts", f"{out}/checkpoint"))
    return wordcount.latest_table(spark, f"{out}/counts")


def stream_topic_to_files(spark: SparkSession, folder: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends the values of the text topic to text files; returns the lines of those files."""
    out = fresh_path(spark, "topic_text")
    records = subscribe(spark, _records_path(folder), TEXT_TOPIC, max_files_per_trigger)
    _await(relay.start_topic_to_files(records, f"{out}/text", f"{out}/checkpoint"))
    return read_lines(spark, f"{out}/text")


def files_to_topic(spark: SparkSession, watched: str, out: str) -> DataFrame:
    """Turns the lines of the files now in ``watched`` into records of the topic folder
    ``out/topic``, resuming from ``out/checkpoint``; returns the topic's key and value."""
    _await(relay.start_files_to_topic(spark, watched, f"{out}/topic", "lines", f"{out}/checkpoint"))
    return read_topic(spark, f"{out}/topic").select("key", "value")


def chained_word_counts(spark: SparkSession, watched: str, out: str) -> DataFrame:
    """Counts the words of the files now in ``watched`` through two topics under ``out``.

    One stream turns lines into records, a second counts their words and publishes each changed count, a
    third follows these updates. Each resumes from its checkpoint. Returns the latest count per word, with
    the place of its record in the second topic.
    """
    files_to_topic(spark, watched, out)
    lines = subscribe(spark, f"{out}/topic", "lines")
    _await(wordcount.start_word_count_updates(lines, f"{out}/counts", f"{out}/counts_checkpoint"))
    updates = subscribe(spark, f"{out}/counts", "word-counts")
    _await(wordcount.start_latest_counts(updates, f"{out}/latest", f"{out}/latest_checkpoint"))
    return wordcount.latest_updates(spark, f"{out}/latest", ["word"])


def topic_archive(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archives the records of all topics once each, by topic and day; returns the archive."""
    out = fresh_path(spark, "topic_archive")
    records = subscribe(spark, _records_path(folder), None, max_files_per_trigger)
    _await(archive.start_archive(records, f"{out}/records", f"{out}/checkpoint"))
    return archive.read_archive(spark, f"{out}/records")


def key_sessions(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follows all topics and groups each key's records into sessions that end with a pause of 30 minutes."""
    out = fresh_path(spark, "key_sessions")
    records = subscribe(spark, _records_path(folder), None, max_files_per_trigger)
    _await(sessions.start_sessions(records, f"{out}/sessions", f"{out}/checkpoint"))
    return sessions.read_sessions(spark, f"{out}/sessions")


def record_replies(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """For every event, the text lines its user sent within a day.

    Each topic is followed by a stream of its own into an archive that holds every record once, so it
    doesn't matter which topic is ahead, how late a record comes or when a stream was stopped.
    """
    out = fresh_path(spark, "record_replies")
    held = []
    for topic in ("events", TEXT_TOPIC):
        records = subscribe(spark, _records_path(folder), topic, max_files_per_trigger)
        _await(archive.start_archive(records, f"{out}/{topic}", f"{out}/{topic}-checkpoint"))
        held.append(archive.read_archive(spark, f"{out}/{topic}"))
    return replies(*held)


# Reference SQL (DuckDB, over view topic_records) for the record counts.
TOPIC_COUNTS_SQL = """
SELECT topic, partition, CAST(count(*) AS BIGINT) AS records FROM topic_records GROUP BY topic, partition
"""
