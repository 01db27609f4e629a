"""Streams over folder topics: results equal the batch answer, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.jobs import streams as jobs
from tessera.streaming.topics import publish_batch
from tessera.streaming import publish, read_topic, subscribe
from tessera.streaming import relay, wordcount
from tests.compare import rows

RECORDS = "topic string, partition int, offset bigint, key string, value string, ts timestamp"


def _arrive(spark, topic_dir, batch, n):
    """Write one file of records into the topic folder, as a producer would."""
    spark.createDataFrame(batch, RECORDS).coalesce(1).write.mode("append").parquet(topic_dir)


def _batches():
    """Two arrivals of records made up for the test: empty, separator-only and null values, a
    redelivered copy and a late record."""
    t = dt.datetime(2024, 1, 1, 10, 0)
    first = [("word-lines", 0, 0, None, "Hi, hi end.", t), ("word-lines", 0, 1, None, "", t),
             ("word-lines", 0, 2, None, ",,,", t), ("word-lines", 0, 3, None, None, t),
             ("events", 0, 0, "1", "e1", t)]
    second = [("word-lines", 0, 4, None, "HI there", t + dt.timedelta(hours=1)),
              ("word-lines", 0, 4, None, "HI there", t + dt.timedelta(hours=1)),  # redelivered copy
              ("word-lines", 1, 0, None, "\tthere", t - dt.timedelta(hours=2)),  # late record
              ("events", 1, 0, None, "e2", t)]
    return first, second


def test_updates_and_totals_survive_a_restart(spark, scratch):
    topic = f"{scratch}/topic"
    first, second = _batches()
    upd, tot, win = f"{scratch}/upd", f"{scratch}/tot", f"{scratch}/win"
    for batch in (first, second):
        _arrive(spark, topic, batch, 1)
        records = subscribe(spark, topic, "word-lines")
        for q in (wordcount.start_word_count_updates(records, f"{upd}/out", f"{upd}/ck"),
                  wordcount.start_word_count_totals(records, f"{tot}/out", f"{tot}/ck"),
                  wordcount.start_windowed_word_counts(records, f"{win}/out", f"{win}/ck")):
            q.awaitTermination()
    updates = dict(rows(wordcount.latest_updates(spark, f"{upd}/out", ["key"]).select("key", "value")))
    assert updates == {"": "2", "hi": "4", "end": "1", "there": "3"}
    totals = dict(rows(wordcount.latest_table(spark, f"{tot}/out")))
    assert totals == {"hi": 4, "end": 1, "there": 3}
    windows = {(r[0].hour, r[2]): r[3] for r in wordcount.latest_updates(
        spark, f"{win}/out", ["window_start", "window_end", "word"]).collect()}
    assert windows == {(10, "hi"): 2, (10, "end"): 1, (11, "hi"): 2, (11, "there"): 2, (8, "there"): 1}


def test_late_records_past_the_allowance_are_dropped(spark, scratch):
    topic = f"{scratch}/topic"
    t = dt.datetime(2024, 1, 1, 12, 0)
    out, ck = f"{scratch}/win", f"{scratch}/ck"
    for batch in ([("word-lines", 0, 0, None, "a", t)], [("word-lines", 0, 1, None, "b", t)],
                  [("word-lines", 0, 2, None, "late", t - dt.timedelta(hours=5))]):
        _arrive(spark, topic, batch, 1)
        wordcount.start_windowed_word_counts(subscribe(spark, topic, "word-lines"), out, ck, lateness="1 hour").awaitTermination()
    words = {r["word"] for r in wordcount.latest_updates(spark, out, ["window_start", "window_end", "word"]).collect()}
    assert words == {"a", "b"}


def test_stream_counts_equal_batch_counts_on_table(spark, medium):
    got = dict(rows(jobs.stream_word_count_totals(spark, medium)))
    lines = spark.read.parquet(f"{medium}/topic_records.parquet").where(
        (F.col("topic") == "word-lines") & F.col("value").isNotNull())
    want = Counter(w for r in lines.select(F.regexp_extract_all(F.lower("value"), F.lit("[a-z0-9_]+"), 0).alias("w"))
                   .collect() for w in r["w"])
    assert got == dict(want)
    updates = {k: int(v) for k, v in rows(jobs.stream_word_count_updates(spark, medium)) if k != ""}
    assert set(updates) == set(want)


def test_subscribe_resumes_without_loss_or_repeat(spark, scratch):
    topic, out, ck = f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ck"
    first, second = _batches()
    for batch in (first, second):
        _arrive(spark, topic, batch, 1)
        relay.start_copy(subscribe(spark, topic, "events"), out, ck, ["partition", "offset", "key", "value"]).awaitTermination()
    relay.start_copy(subscribe(spark, topic, "events"), out, ck, ["partition", "offset", "key", "value"]).awaitTermination()
    assert sorted(rows(spark.read.parquet(out)), key=str) == sorted([(0, 0, "1", "e1"), (1, 0, None, "e2")], key=str)


def test_subscribe_table_keeps_redelivered_copies(spark, medium):
    got = rows(jobs.subscribe_records(spark, medium))
    want = rows(spark.read.parquet(f"{medium}/topic_records.parquet").where(F.col("topic") == "events")
                .select("partition", "offset", "key", "value"))
    assert Counter(got) == Counter(want)


def test_publish_assigns_dense_offsets_and_keeps_values(spark, scratch):
    topic = f"{scratch}/t"
    df = spark.createDataFrame([(i, f"v{i}" if i % 3 else None) for i in range(50)], "id long, v string").repartition(3)
    publish(df, topic, "t", F.col("id"), F.col("v"))
    publish(df, topic, "t", F.col("id"), F.col("v"))
    stored = read_topic(spark, topic)
    assert stored.count() == 100
    per_partition = stored.groupBy("partition").agg(F.count("*").alias("n"), F.countDistinct("offset").alias("d"),
                                                    F.max("offset").alias("m")).collect()
    assert all(r["n"] == r["d"] == r["m"] + 1 for r in per_partition)
    assert Counter(rows(stored.select("key", "value"))) == Counter({(str(i), f"v{i}" if i % 3 else None): 2
                                                                   for i in range(50)})


def test_publish_lines_skips_blank_and_keeps_spaces(spark, medium):
    got = Counter(v for k, v in rows(jobs.publish_lines(spark, medium)))
    lines = [r["line"] for r in spark.read.parquet(f"{medium}/text_lines.parquet").collect()]
    want = Counter(s for s in lines if s is not None and any(ord(c) > 32 for c in s))
    assert got == want


def test_topic_to_files_and_files_to_topic(spark, scratch):
    topic = f"{scratch}/topic"
    first, second = _batches()
    for batch in (first, second):
        _arrive(spark, topic, batch, 1)
        relay.start_topic_to_files(subscribe(spark, topic, "word-lines"), f"{scratch}/text",
                                   f"{scratch}/ck1").awaitTermination()
    lines = Counter(r["line"] for r in spark.read.option("lineSep", "\n").text(f"{scratch}/text")
                    .withColumnRenamed("value", "line").collect())
    assert lines == Counter(["Hi, hi end.", "", ",,,", "HI there", "HI there", "\tthere"])
    watched = f"{scratch}/watched"
    for i, text in enumerate(["a\nb\r\n", "c\n\n"]):
        os.makedirs(f"{watched}/r{i}")
        with open(f"{watched}/r{i}/lines.txt", "w", newline="") as f:
            f.write(text)
        got = jobs.files_to_topic(spark, f"{watched}/*", f"{scratch}/ft")
    assert Counter(rows(got)) == Counter([(None, "a"), (None, "b"), (None, "c"), (None, "")])


def test_publish_records_keeps_every_line_once(spark, medium):
    got = Counter(rows(jobs.publish_records(spark, medium)))
    want = Counter((str(r["line_id"]), r["line"]) for r in spark.read.parquet(f"{medium}/text_lines.parquet").collect())
    assert got == want


def test_topic_to_files_job_writes_every_value(spark, medium):
    got = Counter(line for (line,) in rows(jobs.stream_topic_to_files(spark, medium)))
    values = spark.read.parquet(f"{medium}/topic_records.parquet").where(
        (F.col("topic") == "word-lines") & F.col("value").isNotNull()).select("value").collect()
    want = Counter(v[:-1] if v.endswith("\r") else v for (v,) in values)
    assert got == want


def test_append_mode_emits_each_window_once_after_it_closes(spark, scratch):
    topic, out, ck = f"{scratch}/topic", f"{scratch}/win", f"{scratch}/ck"
    t = dt.datetime(2024, 1, 1, 10, 30)
    batches = [[("word-lines", 0, 0, None, "a a", t)], [("word-lines", 0, 1, None, "a b", t + dt.timedelta(minutes=10))],
               [("word-lines", 0, 2, None, "c", t + dt.timedelta(hours=3))],
               [("word-lines", 0, 3, None, "d", t + dt.timedelta(hours=3, minutes=5))]]
    for batch in batches:
        _arrive(spark, topic, batch, 1)
        wordcount.start_windowed_word_counts(subscribe(spark, topic, "word-lines"), out, ck, lateness="1 hour",
                                             mode="append").awaitTermination()
    got = sorted((r["window_start"].hour, r["word"], r["count"]) for r in spark.read.parquet(out).collect())
    assert got == [(10, "a", 3), (10, "b", 1)]


def test_topic_counts_include_redeliveries(spark, scratch):
    topic, out, ck = f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ck"
    for batch in _batches():
        _arrive(spark, topic, batch, 1)
        wordcount.start_topic_counts(subscribe(spark, topic), out, ck).awaitTermination()
    got = {(r[0], r[1]): r[2] for r in rows(wordcount.latest_table(spark, out))}
    assert got == {("word-lines", 0): 6, ("word-lines", 1): 1, ("events", 0): 1, ("events", 1): 1}


def test_word_count_updates_form_a_topic_others_can_follow(spark, scratch):
    """A second stream counts the update records; replaying a batch neither loses nor repeats any."""
    topic, out = f"{scratch}/topic", f"{scratch}/updates"
    for batch in _batches():
        _arrive(spark, topic, batch, 1)
        records = subscribe(spark, topic, "word-lines", max_files_per_trigger=1)
        wordcount.start_word_count_updates(records, out, f"{scratch}/ck", topic="counts").awaitTermination()
    follow = lambda: relay.start_copy(subscribe(spark, out, "counts"), f"{scratch}/copy", f"{scratch}/ck2",
                                      ["partition", "offset", "key", "value"]).awaitTermination()
    follow()
    sent = read_topic(spark, out, "counts")
    first = sorted(rows(sent.select("partition", "offset", "key", "value")), key=str)
    publish_batch(sent.where("offset >= 0").select("key", "value"), out, "counts", 1)
    follow()
    assert sorted(rows(spark.read.parquet(f"{scratch}/copy")), key=str) == first
    assert len({r[:2] for r in first}) == len(first) and None not in {r[1] for r in first}


def test_update_counts_equal_batch_counts(spark, medium):
    got = {k: int(v) for k, v in rows(jobs.stream_word_count_updates(spark, medium)) if k}
    lines = spark.read.parquet(f"{medium}/topic_records.parquet").where("topic = 'word-lines' AND value IS NOT NULL")
    want = Counter(w for (v,) in lines.select(F.lower("value")).collect() for w in re.findall("[a-z0-9_]+", v))
    assert got == dict(want)


def test_a_backlog_in_many_micro_batches_counts_the_same(spark, medium, scratch):
    records = spark.read.parquet(f"{medium}/topic_records.parquet")
    records.repartition(4).write.parquet(f"{scratch}/topic_records.parquet")
    for job in (jobs.stream_word_count_totals, jobs.stream_word_count_updates, jobs.subscribe_records):
        assert Counter(rows(job(spark, scratch, max_files_per_trigger=1))) == Counter(rows(job(spark, medium)))
