"""Sessions and replies of streams, across batches and restarts, against plain Python on whole tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tessera.jobs import streams as jobs
from tessera.streaming import sessions, subscribe
from tessera.streaming.batches import latest, read_batches, write_batch
from tessera.streaming.replies import replies

RECORDS = "topic string, partition int, offset bigint, key string, value string, ts timestamp"
START = dt.datetime(2024, 1, 1, 10, 0)


def _at(minutes, seconds=0):
    return START + dt.timedelta(minutes=minutes, seconds=seconds)


def _sessions(records, pause):
    times = defaultdict(list)
    for r in {(r["topic"], r["partition"], r["offset"]): r for r in records}.values():
        if r["key"] is not None:
            times[r["topic"], r["key"]].append(r["ts"])
    want = set()
    for key, own in times.items():
        own.sort()
        cuts = [0, *(i for i in range(1, len(own)) if own[i] - own[i - 1] > pause), len(own)]
        want |= {(*key, own[a], own[b - 1], b - a) for a, b in zip(cuts, cuts[1:])}
    return want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sessions_of_whole_topics(spark, data_root, tables):
    records = spark.read.parquet(f"{data_root}/{tables}/topic_records.parquet").collect()
    got = jobs.key_sessions(spark, f"{data_root}/{tables}").collect()
    want = _sessions(records, dt.timedelta(minutes=30))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_sessions_join_over_restarts(spark, scratch):
    """Records made up for the test: a pause of just 30 minutes, a longer one, copies, and one that comes late."""
    arrivals = [[("a", 0, 0, "k", "x", _at(0)), ("a", 0, 1, "k", None, _at(30)), ("a", 0, 2, "k", "", _at(60, 1)), ("a", 0, 3, None, "x", _at(1))],
                [("a", 0, 1, "k", None, _at(30)), ("a", 1, 0, "K", "x", _at(5)), ("b", 0, 0, "k", "x", _at(5))],
                [("a", 0, 4, "k", "late", _at(45)), ("a", 0, 4, "k", "late", _at(45))]]
    seen = []
    for batch in arrivals:
        spark.createDataFrame(batch, RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        sessions.start_sessions(subscribe(spark, f"{scratch}/topic"), f"{scratch}/out", f"{scratch}/progress").awaitTermination()
        seen.append({tuple(r) for r in sessions.read_sessions(spark, f"{scratch}/out").collect()})
    assert seen[0] == {("a", "k", _at(0), _at(30), 2), ("a", "k", _at(60, 1), _at(60, 1), 1)}
    assert seen[2] == {("a", "k", _at(0), _at(60, 1), 4), ("a", "K", _at(5), _at(5), 1), ("b", "k", _at(5), _at(5), 1)}


def test_merged_batches_are_not_read_again(spark, scratch):
    """Only the merged folder and the batches after it are read, also after a batch was repeated."""
    path, reduced = f"{scratch}/counts", lambda rows: latest(rows, ["word"])
    row = lambda *r: spark.createDataFrame([r], "word string, count int")
    for n in range(8):
        write_batch(row("ab"[n % 2], n), path, n, reduced, merge_every=3)
    write_batch(row("b", 5), path, 5, reduced, merge_every=3)
    files = read_batches(spark, path).inputFiles()
    assert {f.split("/counts/")[1].split("/part")[0] for f in files} == {"_merged/upto=5", "batch=6", "batch=7"}
    assert {tuple(r) for r in latest(read_batches(spark, path), ["word"]).collect()} == {("a", 6), ("b", 7)}


def _replies(records, within):
    once = {(r["topic"], r["partition"], r["offset"]): r for r in records}.values()
    lines = defaultdict(list)
    for r in once:
        if r["topic"] == "word-lines" and r["key"] is not None:
            lines[r["key"]].append(r["ts"])
    want = set()
    for r in once:
        if r["topic"] == "events" and r["key"] is not None:
            found = [t for t in lines[f"user-{r['key']}"] if r["ts"] <= t <= r["ts"] + within]
            want.add((r["partition"], r["offset"], r["key"], r["ts"], len(found), min(found, default=None)))
    return want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_replies_of_whole_topics(spark, data_root, tables):
    records = spark.read.parquet(f"{data_root}/{tables}/topic_records.parquet").collect()
    got = jobs.record_replies(spark, f"{data_root}/{tables}").collect()
    want = _replies(records, dt.timedelta(hours=24))
    assert {tuple(r) for r in got} == want and len(got) == len(want) and any(r[4] for r in want)


@pytest.mark.parametrize("slot", ["7 minutes", "1 hour", "3 days"])
def test_replies_at_the_bounds(spark, slot):
    """Records made up for the test: at the same moment, at the last one, just after it, and of users with like names."""
    rows = [("events", 0, 0, "1", "e", _at(0)), ("events", 0, 1, "1", "e", _at(0)), ("events", 0, 2, "", "e", _at(0)), ("events", 0, 3, None, "e", _at(0)),
            ("events", 0, 4, "2", "e", _at(300)), *[("word-lines", 0, i, "user-1", None, _at(m, s)) for i, (m, s) in enumerate(
                [(0, 0), (0, 0), (60, 0), (60, 1), (-1, 0), (30, 0)])],
            ("word-lines", 1, 0, "user-", "x", _at(59)), ("word-lines", 1, 1, "user-11", "x", _at(1)), ("word-lines", 1, 2, None, "x", _at(1)),
            ("word-lines", 1, 3, "1", "x", _at(1)), ("word-lines", 1, 4, "user-2", "x", _at(299))]
    table = spark.createDataFrame(rows, RECORDS)
    got = replies(table.where("topic = 'events'"), table.where("topic = 'word-lines'"), "1 hour", slot=slot).collect()
    assert {tuple(r) for r in got} == _replies(table.collect(), dt.timedelta(hours=1)) and len(got) == 4
    assert {r["offset"]: r["replies"] for r in got} == {0: 4, 1: 4, 2: 1, 4: 0}
