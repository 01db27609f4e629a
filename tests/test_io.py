"""Sources, sinks and catalog tables: parsing rules, round trips and partial overwrites."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.jobs import files, warehouse
from tessera.plans import films
from tessera.plans.warehouse import BOOKING_WAREHOUSE_LOAD_SQL, booking_warehouse_load, parse_reservation_export
from tessera.sinks import reset_tables, table_row_counts, write_delimited, write_if_absent, write_partitioned
from tessera.sinks.text import delimited
from tessera.sources import file_inventory, read_lines, read_nested_json
from tessera.workspace import fresh_database
from tests.compare import assert_matches_sql, rows

# Export lines made up for the test: one of each kind of damage.
EXPORT = [
    "reservation_id,client_id,hotel_id,date_debut,date_fin,prix_total",
    "",
    "  \t",
    "1,2,3,2024-01-05,2024-01-07,100.50",
    " 4,NA,\\N,05/01/2024,2024-02-30,1 250,00",
    "5,6,7,2024-01-05",
    "8,9,10,2024-01-05,2024-01-06,12.00,x,y",
    '"11,12,13,2024-01-05,2024-01-06,5',
    "14,15,16,2024-01-05,2024-01-06,7.25\r",
    "17,,18,,2024-01-06,",
]


def test_export_parsing_rules(spark):
    lines = spark.createDataFrame([(x,) for x in EXPORT], "line string")
    got = rows(parse_reservation_export(lines))
    d = lambda day: dt.date(2024, 1, day)
    assert got == [
        (1, 2, 3, d(5), d(7), 100.5),
        (4, None, None, None, None, None),
        (5, 6, 7, d(5), None, None),
        (8, 9, 10, d(5), d(6), 12.0),
        (None, 12, 13, d(5), d(6), 5.0),
        (14, 15, 16, d(5), d(6), 7.25),
        (17, None, 18, None, d(6), None),
    ]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_booking_warehouse_counts(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_matches_sql(warehouse.booking_warehouse_load(spark, folder), folder, BOOKING_WAREHOUSE_LOAD_SQL)


def test_partitioned_overwrite_keeps_untouched_partitions(spark):
    table = f"{fresh_database(spark, 'test')}.parts"
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "n int, p string")
    write_partitioned(first, table, "p")
    write_partitioned(spark.createDataFrame([(9, "a")], "n int, p string"), table, "p")
    assert sorted(rows(spark.table(table)), key=str) == sorted([(9, "a"), (3, "b"), (4, None)], key=str)
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_flights_partitioned_load_replaces_only_loaded_months(spark, small):
    from tessera.plans.flights import valid_flights
    from tessera.plans.warehouse import flights_partitioned_load
    valid = valid_flights(spark.read.parquet(f"{small}/flights.parquet"))
    table = f"{fresh_database(spark, 'test')}.flights"
    before = {(r[0], r[1]): r[2] for r in rows(flights_partitioned_load(valid, table))}
    one = valid.where((F.col("year") == 2020) & (F.col("month") == 1)).limit(3)
    after = {(r[0], r[1]): r[2] for r in rows(flights_partitioned_load(one, table))}
    assert after[(2020, 1)] == 3
    assert {k: v for k, v in after.items() if k != (2020, 1)} == {k: v for k, v in before.items() if k != (2020, 1)}


def test_delimited_lines(spark, scratch):
    df = spark.createDataFrame([(1, " Zoé", None, 3, "a,b", 60000.0), (None, None, None, None, None, None)],
                               schemas.EMPLOYEES)
    write_delimited(df, f"{scratch}/out")
    assert sorted(rows(read_lines(spark, f"{scratch}/out"))) == [(",,,,,",), ("1, Zoé,,3,a,b,60000.0",)]
    with pytest.raises(Exception):
        write_delimited(df, f"{scratch}/out")


def test_bags_render_in_array_order(spark):
    df = spark.createDataFrame([("d1", 2, [("T1", 1999), ("T2", None)]), ("d2", 0, []), (None, 1, None)],
                               "director_id string, nb_films bigint, films array<struct<title:string,year:int>>")
    assert sorted(rows(delimited(df)), key=str) == sorted([("d1,2,{(T1,1999),(T2,)}",), ("d2,0,{}",), (",1,",)],
                                                           key=str)


def test_nested_delimited_job_writes_one_line_per_director(spark, small):
    lines = rows(files.write_nested_delimited(spark, small))
    assert len(lines) == films.films_by_director(spark.read.parquet(f"{small}/films.parquet")).count()
    assert all("{" in line for (line,) in lines)


def test_write_if_absent_skips_second_write(spark, small):
    got = files.write_if_absent(spark, small)
    assert Counter(rows(got)) == Counter(rows(spark.read.parquet(f"{small}/guests.parquet")))


def test_write_if_absent_on_existing_path(spark, scratch):
    write_if_absent(spark.range(3), f"{scratch}/x")
    write_if_absent(spark.range(5), f"{scratch}/x")
    assert spark.read.parquet(f"{scratch}/x").count() == 3


def test_file_inventory(spark, scratch):
    os.makedirs(f"{scratch}/d/sub")
    for name, body in [("a.txt", "abc"), ("sub/b.bin", "x" * 10), ("_hidden", "zz"), (".dot", "zz"), ("empty", "")]:
        with open(f"{scratch}/d/{name}", "w") as f:
            f.write(body)
    got = sorted((r[1], r[2]) for r in rows(file_inventory(spark, f"{scratch}/d")))
    assert got == [("a.txt", 3), ("b.bin", 10)]
    with pytest.raises(Exception):
        file_inventory(spark, f"{scratch}/missing").collect()


def test_file_inventory_of_tables(spark, small):
    got = {r[1]: r[2] for r in rows(files.file_inventory(spark, small))}
    assert got == {n: os.path.getsize(f"{small}/{n}") for n in os.listdir(small)}


def test_read_lines_drops_one_carriage_return(spark, scratch):
    os.makedirs(f"{scratch}/t")
    with open(f"{scratch}/t/f.txt", "w", newline="") as f:
        f.write("a\r\n\r\r\n\tb \n\nc")
    assert rows(read_lines(spark, f"{scratch}/t")) == [("a",), ("\r",), ("\tb ",), ("",), ("c",)]


def test_nested_json_round_trip(spark, scratch, small):
    source = spark.read.parquet(f"{small}/films.parquet")
    source.write.json(f"{scratch}/films")
    back = read_nested_json(spark, f"{scratch}/films", schemas.FILMS)
    assert Counter(rows(back)) == Counter(rows(source))
    made = spark.createDataFrame([("m1", None, None, None, None, None, None, None),
                                  ("m2", None, None, None, None, None, (None,), [])], schemas.FILMS)
    made.write.json(f"{scratch}/made")
    assert sorted(rows(read_nested_json(spark, f"{scratch}/made", schemas.FILMS)), key=str) == \
        sorted(rows(made), key=str)


def test_doubles_are_written_in_plain_notation(spark):
    values = [60000.0, 1e7, 1.2345e7, 1e-4, -2.5e8, 123.456, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in rows(delimited(df))]
    assert got == ["60000.0", "10000000.0", "12345000.0", "0.0001", "-250000000.0", "123.456", ""]
    assert all(float(t) == v for t, v in zip(got, values) if v is not None)


def test_salted_partitions_spread_a_value_over_files(spark, scratch):
    import glob
    table = f"{fresh_database(spark, 'test')}.salted"
    df = spark.range(2000).select((F.col("id") % 3).cast("int").alias("p"), F.col("id"))
    write_partitioned(df, table, "p", files_per_partition=4)
    assert spark.table(table).count() == 2000
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    files = glob.glob(location.replace("file:", "") + "/p=0/*.parquet")
    assert 2 <= len(files) <= 4


def test_write_delimited_job_has_five_commas_per_line(spark, medium):
    lines = [line for (line,) in rows(files.write_delimited(spark, medium))]
    employees = spark.read.parquet(f"{medium}/employees.parquet")
    assert len(lines) == employees.count()
    text_commas = sum((r["nom"] or "").count(",") + (r["prenom"] or "").count(",") + (r["region"] or "").count(",")
                      for r in employees.collect())
    assert sum(line.count(",") for line in lines) == 5 * len(lines) + text_commas


def test_malformed_json_line_reads_as_nulls(spark, scratch):
    os.makedirs(f"{scratch}/j")
    with open(f"{scratch}/j/films.json", "w") as f:
        # Film records made up for the test; the second line is deliberately broken.
        f.write('{"_id": "m1", "title": "T", "year": 2001, "director": {"id": "a1"}, "actors": []}\n{"_id": "m2", "tit\n')
    got = sorted(rows(read_nested_json(spark, f"{scratch}/j", schemas.FILMS)), key=str)
    assert got[0] == ("m1", "T", 2001, None, None, None, ("a1",), ())
    assert got[1] == (None,) * 8


def test_load_table_from_file_creates_database_and_replaces_rows(spark, scratch):
    import uuid
    from tessera.sinks import load_table_from_file
    os.makedirs(f"{scratch}/d")
    with open(f"{scratch}/d/depts.txt", "w") as f:
        f.write("1,Sales\n2,\n")
    table = f"load_{uuid.uuid4().hex[:8]}.departments"
    assert sorted(rows(load_table_from_file(spark, f"{scratch}/d", schemas.DEPARTMENTS, table))) == \
        [(1, "Sales"), (2, None)]
    with open(f"{scratch}/d/depts.txt", "w") as f:
        f.write("3,Ops\n")
    spark.catalog.refreshByPath(f"{scratch}/d")
    assert rows(load_table_from_file(spark, f"{scratch}/d", schemas.DEPARTMENTS, table)) == [(3, "Ops")]


def test_hot_partition_value_is_split_without_losing_rows(spark):
    import glob
    table = f"{fresh_database(spark, 'test')}.hot"
    # One city made up to hold a third of the rows.
    df = spark.range(12000).select(F.when(F.col("id") % 3 == 0, F.lit("Paris"))
                                   .otherwise(F.concat(F.lit("c"), (F.col("id") % 50).cast("string"))).alias("ville"),
                                   F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("pad"))
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "32k")
    try:
        write_partitioned(df, table, "ville")
    finally:
        spark.conf.set(key, before)
    stored = spark.table(table)
    assert stored.count() == 12000 and stored.select("id").distinct().count() == 12000
    assert stored.where(F.col("ville") == "Paris").count() == 4000
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    assert len(glob.glob(location.replace("file:", "") + "/ville=Paris/*.parquet")) > 1


def test_inventory_of_odd_file_and_folder_names(spark, scratch):
    for name in ("_part/x.txt", "a b/c d.txt", "_a=b", ".hidden", "plain.txt", "empty.txt"):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as f:
            f.write("" if name == "empty.txt" else "text")
    got = {r["file_name"]: r for r in file_inventory(spark, scratch).collect()}
    assert got.keys() == {"x.txt", "c d.txt", "plain.txt"}
    assert got["c d.txt"]["path"].endswith("/a%20b/c%20d.txt") and got["x.txt"]["size_bytes"] == 4


def test_reset_leaves_views_alone(spark):
    database = fresh_database(spark, "reset")
    spark.range(3).write.saveAsTable(f"{database}.numbers")
    spark.range(2).createOrReplaceTempView("kept_view")
    assert [r["tableName"] for r in reset_tables(spark, database).collect()] == ["numbers"]
    assert rows(table_row_counts(spark, {"n": f"{database}.numbers", "v": "kept_view"})) == [("n", 0), ("v", 2)]
    spark.catalog.dropTempView("kept_view")


def test_empty_text_in_a_partition_column_fails_the_write(spark):
    table = f"{fresh_database(spark, 'empty')}.t"
    with pytest.raises(Exception, match="empty text in partition column"):
        write_partitioned(spark.createDataFrame([(1, "a"), (2, "")], "n int, city string"), table, "city")


def test_all_reservation_tables_hold_the_same_rows(spark, data_root):
    folder = f"{data_root}/odd"
    lines, guests, hotels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("reservation_lines", "guests", "hotels"))
    database = fresh_database(spark, "same")
    booking_warehouse_load(spark, lines, guests, hotels, database)
    names = ["reservation_id", "client_id", "hotel_id", "date_debut", "date_fin", "prix_total"]
    held = [Counter(rows(spark.table(f"{database}.{t}").select(*names)))
            for t in ("reservations", "reservations_staged", "reservations_bucketed")]
    assert held[0] == held[1] == held[2] and any(r[3] is None for r in held[0])
