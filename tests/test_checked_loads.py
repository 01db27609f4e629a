"""Loads that must hold every record once: the checked booking export, the topic archive, the chained word
counts and the booking reports. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

from tessera.jobs import bookings, reports, streams
from tessera.plans import warehouse as plan
from tessera.streaming import archive, read_topic
from tessera.workspace import fresh_database

EXPORT = ["reservation_id,client_id,hotel_id,date_debut,date_fin,prix_total", " \t", "1,2,3,2024-01-01,2024-01-02,10.5",
          " 1,2,3,2024-01-01,2024-01-02,10.50,extra", "1,2,3,2024-02-30,2024-01-02,1 250,00", "5,NA,\\N"]


def test_every_export_line_is_accounted_for(spark):
    lines = spark.createDataFrame([(i, "f", line) for i, line in enumerate(EXPORT)],
                                  "line_id bigint, file_name string, line string")
    checked = plan.check_reservation_export(lines).cache()
    assert {r["line_id"]: (r["outcome"], r["faults"]) for r in checked.collect()} == {
        0: ("skipped", []), 1: ("skipped", []), 2: ("loaded", []), 3: ("repeated", []),
        4: ("rejected", ["date_debut", "prix_total"]),
        5: ("rejected", ["client_id", "hotel_id", "date_debut", "date_fin", "prix_total"])}
    db = fresh_database(spark, "checked_test")
    for _ in range(2):  # the second load adds nothing
        plan.store_checked_bookings(checked, db)
        assert [r["reservation_id"] for r in spark.table(f"{db}.bookings").collect()] == [1]
        assert {r["line"] for r in spark.table(f"{db}.quarantine").collect()} == set(EXPORT[4:])
        assert spark.table(f"{db}.quarantine").count() == 2


def test_archive_keeps_one_copy_across_calls(spark, scratch):
    t = dt.datetime(2024, 1, 1, 23, 59)
    first = [("a", 0, 0, None, None, t), ("a", 0, 0, None, None, t), ("7", 0, 0, "k", " ", t)]
    second = [("a", 0, 0, None, None, t), ("a", 1, 0, None, "late", t - dt.timedelta(days=9))]
    schema = "topic string, partition int, offset bigint, key string, value string, ts timestamp"
    for batch in (first, second, second):
        archive.add_to_archive(spark.createDataFrame(batch, schema), f"{scratch}/archive")
    stored = archive.read_archive(spark, f"{scratch}/archive").collect()
    assert Counter(tuple(r) for r in stored) == Counter(
        [(*first[0], t.date()), (*first[2], t.date()), (*second[1], dt.date(2023, 12, 23))])


def test_archive_of_a_whole_table(spark, data_root):
    folder = f"{data_root}/odd"
    want = {tuple(r) for r in spark.read.parquet(f"{folder}/topic_records.parquet").collect()}
    got = streams.topic_archive(spark, folder).drop("day").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_chained_counts_resume_after_each_arrival(spark, scratch):
    watched, out = Path(scratch, "in"), f"{scratch}/out"
    watched.mkdir()
    for name, text in [("1", "Hi, hi\n\nend\n"), ("2", "hi there\n"), ("3", "end\nend\n")]:
        (watched / f"{name}.txt").write_text(text)
        latest = streams.chained_word_counts(spark, str(watched), out)
    got = {r["word"]: r for r in latest.collect()}
    assert {w: r["count"] for w, r in got.items()} == {"hi": 3, "": 1, "end": 3, "there": 1}
    updates = read_topic(spark, f"{out}/counts", "word-counts").collect()
    assert len({(r["partition"], r["offset"]) for r in updates}) == len(updates)
    for word, row in got.items():
        own = [r for r in updates if r["key"] == word]
        last = max(own, key=lambda r: r["offset"])
        assert {r["partition"] for r in own} == {row["partition"]}
        assert (last["offset"], last["value"]) == (row["offset"], str(row["count"]))


def test_booking_reports_remain_and_their_database_goes(spark, small):
    before = {d.name for d in spark.catalog.listDatabases()}
    counts = {r["report"]: r["rows"] for r in reports.booking_report_files(spark, small).collect()}
    assert len(counts) == 16 and {d.name for d in spark.catalog.listDatabases()} == before
    for name in ["list_clients", "reservation_details", "city_stats", "client_spend", "monthly_bookings"]:
        assert counts[name] == getattr(bookings, name)(spark, small).count()
