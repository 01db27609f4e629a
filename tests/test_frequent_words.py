"""Frequent words from sketches, against exact counts."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest

from tessera.jobs import streams as jobs
from tessera.streaming import frequent, subscribe
from tests.compare import rows

RECORDS = "topic string, partition int, offset bigint, key string, value string, ts timestamp"


def _ranked(counts, k=100):
    return [(place, word, n) for place, (word, n) in
            enumerate(sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:k], 1)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_counts_are_exact_while_the_sketch_holds_all_words(spark, data_root, name):
    folder = f"{data_root}/{name}"
    sent = spark.read.parquet(f"{folder}/topic_records.parquet").where("topic = 'word-lines' AND value IS NOT NULL")
    want = Counter(w for r in sent.select("value").collect() for w in re.findall("[a-z0-9_]+", r["value"].lower()))
    assert len(want) < frequent.TRACKED
    got = jobs.frequent_stream_words(spark, folder).collect()
    assert sorted((r["place"], r["word"], r["count"]) for r in got) == _ranked(want)


def test_error_stays_within_its_bound_over_restarts_and_merges(spark, scratch):
    """Far more words than a sketch can hold, made up for the test, arrive in 21 batches over three days."""
    draw, counts, by_day, tracked = random.Random(5), Counter(), {}, 48
    for batch in range(21):
        day = dt.datetime(2024, 1, 1 + batch % 3, 12)
        words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(400)] + [f"once{batch}x{i}" for i in range(200)]
        draw.shuffle(words)
        counts.update(words)
        by_day.setdefault(day.date(), Counter()).update(words)
        lines = [("t", 0, 60 * batch + i, None, " ".join(words[10 * i:10 * i + 10]), day) for i in range(60)]
        spark.createDataFrame(lines, RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        if batch in (6, 20):  # stopped and started again
            records = subscribe(spark, f"{scratch}/topic", "t", max_files_per_trigger=1)
            frequent.start_frequent_words(records, f"{scratch}/out", f"{scratch}/ck", tracked).awaitTermination()

    day = dt.date(2024, 1, 2)
    for exact, span in ((counts, {}), (by_day[day], {"first": day, "last": day})):
        found = frequent.frequent_words(spark, f"{scratch}/out", 10, tracked=tracked, **span).collect()
        error = found[0]["max_error"]
        assert error == -(-sum(exact.values()) * 3.5 // 64)
        assert all(exact[r["word"]] <= r["count"] <= exact[r["word"]] + error for r in found)
        assert {w for w, n in exact.items() if n > 2 * error} <= {r["word"] for r in found}
        assert [r["place"] for r in found] == list(range(1, len(found) + 1))


def test_records_without_words_or_time(spark, scratch):
    made_up = [("t", 0, 0, None, None, None), ("t", 0, 1, None, "", dt.datetime(2024, 1, 1)),
               ("t", 0, 2, None, "b a", None), ("t", 0, 3, None, "b", dt.datetime(2024, 1, 1))]
    for i, part in enumerate((made_up[:2], made_up[2:])):
        spark.createDataFrame(part, RECORDS).write.mode("append").parquet(f"{scratch}/topic")
        frequent.start_frequent_words(subscribe(spark, f"{scratch}/topic"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
        got = rows(frequent.frequent_words(spark, f"{scratch}/out").select("place", "word", "count"))
        assert sorted(got) == ([] if i == 0 else [(1, "b", 2), (2, "a", 1)])
    dated = frequent.frequent_words(spark, f"{scratch}/out", first=dt.date(2024, 1, 1))
    assert rows(dated.select("word", "count")) == [("b", 1)]
