"""Changes between loads, subtotals, ledger history, the text index and merged files, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tessera.jobs import bookings, ledger, warehouse, words
from tessera.plans import warehouse as plan
from tessera.plans.bookings import revenue_cube
from tessera.plans.words import look_up, store_text_index, text_index
from tessera.sinks import compact_table, partition_files
from tessera.sources import file_inventory
from tessera.streaming import archive
from tessera.workspace import fresh_database

FIELDS = ["client_id", "hotel_id", "date_debut", "date_fin", "prix_total"]


def _typed(line):
    parts = [p.strip() for p in line.split(",")] + [""] * 6

    def date(text):
        try:
            return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A) else None
        except ValueError:
            return None

    number = lambda text: int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None
    price = Decimal(parts[5]).quantize(Decimal("0.01")) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", parts[5]) else None
    return number(parts[0]), (number(parts[1]), number(parts[2]), date(parts[3]), date(parts[4]), price)


def _changes(before, after):
    loads = []
    for lines in (before, after):
        loads.append({})
        for _, line in sorted((r["line_id"], r["line"]) for r in lines):
            booking, values = _typed(line)
            if booking is not None:
                loads[-1][booking] = values
    old, new = loads
    want = {(i, "gone", (), old[i], None) for i in old.keys() - new.keys()} | {(i, "added", (), None, new[i]) for i in new.keys() - old.keys()}
    return want | {(i, "changed", tuple(f for f, a, b in zip(FIELDS, old[i], new[i]) if a != b), old[i], new[i])
                   for i in old.keys() & new.keys() if old[i] != new[i]}


def _read(rows):
    plain = lambda booking: None if booking is None else tuple(booking)
    return {(r["reservation_id"], r["change"], tuple(r["changed_fields"]), plain(r["before"]), plain(r["after"])) for r in rows}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_changes_of_whole_exports(spark, data_root, tables):
    before, after = (spark.read.parquet(f"{data_root}/{tables}/{t}.parquet").collect() for t in ("reservation_lines", "reservation_lines_next"))
    got = warehouse.booking_changes(spark, f"{data_root}/{tables}").collect()
    want = _changes(before, after)
    assert _read(got) == want and len(got) == len(want)
    assert {r[1] for r in want} == {"added", "changed", "gone"} and any(None in r[4] for r in want if r[1] == "changed")


def test_swapped_loads_swap_their_changes(spark):
    """Export lines made up for the test: written differently, exported twice, emptied, and without an id."""
    table = lambda *lines: spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    a = table("reservation_id,client_id", "1,2,3,2024-01-01,2024-01-02,10.5", "2,2,3,,,7", "2,5,3,,,7", "3,NA,,,,", ",1,1,,,", "4,1,1,,,5")
    b = table(" 1, 2,3,2024-01-01,2024-01-02,10.50,extra", "2,5,,,,8", "3,,\\N,,,", "5,1", "", "x,1")
    there, back = _read(plan.booking_changes(a, b).collect()), _read(plan.booking_changes(b, a).collect())
    assert {(r[0], r[1], r[2]) for r in there} == {(2, "changed", ("hotel_id", "prix_total")), (4, "gone", ()), (5, "added", ())}
    swap = {"added": "gone", "gone": "added", "changed": "changed"}
    assert back == {(i, swap[change], fields, new, old) for i, change, fields, old, new in there}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cube_levels_add_up(spark, data_root, tables):
    read = lambda t: spark.read.parquet(f"{data_root}/{tables}/{t}.parquet")
    cities = defaultdict(list)
    for r in read("hotels").collect():
        cities[r["hotel_id"]].append(r["ville"])
    sums = defaultdict(lambda: [0, []])
    for r in read("reservations").collect():
        month = r["date_debut"] and r["date_debut"].replace(day=1)
        for city in cities.get(r["hotel_id"], []) if r["hotel_id"] is not None else []:
            for key in (("city_month", city, month), ("city", city, None), ("month", None, month), ("total", None, None)):
                sums[key][0] += 1
                sums[key][1] += [r["prix_total"]] if r["prix_total"] is not None else []
    got = bookings.revenue_cube(spark, f"{data_root}/{tables}").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (n, sum(p) if p else None) for k, (n, p) in sums.items()}
    assert len(got) == len(sums)
    assert revenue_cube(read("hotels").limit(0), read("reservations")).collect() == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cities_at_the_time_of_sale(spark, data_root, tables):
    cells = defaultdict(set)
    for r in spark.read.parquet(f"{data_root}/{tables}/ledger_puts.parquet").collect():
        cells[r["row_key"], r["family"], r["qualifier"]].add((r["version"], r["value"].encode()))
    text = lambda write: write[1].decode() if write else None
    want = set()
    for (row, family, qualifier), writes in cells.items():
        if (family, qualifier) == ("sales", "amount"):
            written, city = max(writes)[0], cells.get((row, "customer", "city"), set())
            want.add((row, text(max(writes)), written, text(max((w for w in city if w[0] <= written), default=None)), text(max(city, default=None))))
    got = ledger.ledger_as_of(spark, f"{data_root}/{tables}").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) and any(r[3] != r[4] for r in want)


def _words(text):
    return "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text.lower()).split()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_index_of_whole_texts(spark, data_root, tables):
    want = defaultdict(Counter)
    for r in spark.read.parquet(f"{data_root}/{tables}/text_lines.parquet").where("line IS NOT NULL").collect():
        for word in _words(r["line"]):
            want[word, r["source"]][r["line_id"]] += 1
    got = words.text_index(spark, f"{data_root}/{tables}").collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == {k: (n.total(), sorted(n)) for k, n in want.items()} and len(got) == len(want)


def test_a_look_up_reads_one_part(spark):
    lines = spark.createDataFrame([(1, "f", "A-b a, 7½ É"), (2, "f", "É a\u0301 a"), (3, "g", None)], "line_id bigint, source string, line string")
    table = f"{fresh_database(spark, 'index_test')}.words"
    store_text_index(text_index(lines), table, buckets=8)
    assert {r["word"] for r in spark.table(table).collect()} == {"a", "b", "7", "é", "a\u0301"}
    own = look_up(spark, table, "É").select("_metadata.file_name").first()[0]
    for file in spark.table(table).inputFiles():
        if not file.endswith(own):  # the others can't be read any more
            with open(file.removeprefix("file://").removeprefix("file:"), "w") as broken:
                broken.write("x" * 99)
    assert [tuple(r) for r in look_up(spark, table, "É").collect()] == [("é", "f", 2, [1, 2])]
    with pytest.raises(Exception):
        spark.table(table).collect()


def test_merged_partitions_hold_the_same_rows(spark):
    """Rows made up for the test: repeated ones, nulls, and a partition without a value."""
    table = f"{fresh_database(spark, 'merge_test')}.t"
    rows = [(i % 7, None if i % 5 else f"it's {i}", ["x'y", "b", None][i % 3], dt.date(2024, 1, 1 + i % 2)) for i in range(60)]
    for n in range(4):
        df = spark.createDataFrame(rows[n::4] + rows[:3], "n int, text string, kind string, day date").repartition(2)
        df.write.insertInto(table) if n else df.write.partitionBy("kind", "day").saveAsTable(table)
    before = Counter(tuple(r) for r in spark.table(table).collect())
    assert min(r["files"] for r in partition_files(spark, table).collect()) > 1
    assert len(compact_table(spark, table)) == 6
    assert Counter(tuple(r) for r in spark.table(table).collect()) == before
    assert {r["files"] for r in partition_files(spark, table).collect()} == {1}
    assert compact_table(spark, table) == []
    spark.createDataFrame([(1, "new", "b", dt.date(2024, 1, 1))], "n int, text string, kind string, day date").write.insertInto(table)
    assert len(compact_table(spark, table)) == 1 and spark.table(table).count() == before.total() + 1


def test_large_partitions_keep_several_files(spark):
    table = f"{fresh_database(spark, 'merge_test')}.t"
    spark.range(20_000).selectExpr("id", "'a' AS kind").repartition(12).write.partitionBy("kind").saveAsTable(table)
    size = partition_files(spark, table).first()["size_bytes"]
    compact_table(spark, table, file_bytes=size // 3)
    after = partition_files(spark, table).first()
    assert 1 < after["files"] <= 4 and after["records"] == 20_000 and spark.table(table).distinct().count() == 20_000


def test_inventory_lists_files_being_copied(spark, scratch):
    for place in ("a/x.csv", "a/_hidden/y.csv._COPYING_", "a/.z", "_w", "b/empty"):
        os.makedirs(os.path.dirname(f"{scratch}/{place}"), exist_ok=True)
        with open(f"{scratch}/{place}", "w") as file:
            file.write("" if place == "b/empty" else "data")
    assert {(r["file_name"], r["size_bytes"]) for r in file_inventory(spark, scratch).collect()} == {("x.csv", 4), ("y.csv._COPYING_", 4)}
    with pytest.raises(Exception, match="does not exist"):
        file_inventory(spark, f"{scratch}/missing")


def test_records_without_a_time_are_archived_once(spark, scratch):
    """Records made up for the test, delivered twice."""
    rows = spark.createDataFrame([("a", 0, 0, "k", "v", None), ("a", 0, 1, "k", "v", dt.datetime(2024, 1, 1))],
                                 "topic string, partition int, offset bigint, key string, value string, ts timestamp")
    for _ in range(2):
        archive.add_to_archive(rows, f"{scratch}/archive")
    assert archive.read_archive(spark, f"{scratch}/archive").count() == 2
