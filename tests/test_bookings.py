"""Hotel booking analyses: checked against reference SQL on whole tables and on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tessera.jobs import bookings as jobs
from tessera.plans import bookings as plan
from tests.compare import assert_matches_sql, rows

CASES = [
    (jobs.list_clients, plan.LIST_CLIENTS_SQL),
    (jobs.hotels_in_city, plan.HOTELS_IN_PARIS_SQL),
    (jobs.stay_length_by_city, plan.STAY_LENGTH_BY_CITY_SQL),
    (jobs.clean_client_contacts, plan.CLEAN_CLIENT_CONTACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert_matches_sql(job(spark, folder), folder, sql)


def _frames(spark):
    """Guests, hotels and reservations made up for the test: namesakes, repeats, unknown and null keys."""
    guests = spark.createDataFrame(
        [(1, "Ana", "a@x", "0601"), (2, "Ana", None, None), (3, "Bo", "b@x", "0603"), (4, None, None, None)],
        "client_id bigint, nom string, email string, telephone string")
    hotels = spark.createDataFrame(
        [(10, "Ritz", 5, "Paris"), (11, "Ritz", 3, "Paris"), (12, "Inn", None, "Paris "), (13, "Lodge", 2, None),
         (14, "Empty", 4, "Lyon")],
        "hotel_id bigint, nom string, etoiles int, ville string")
    d = dt.date
    reservations = spark.createDataFrame(
        [(100, 1, 10, d(2024, 1, 1), d(2024, 1, 4), Decimal("100.00")),
         (100, 1, 10, d(2024, 1, 1), d(2024, 1, 4), Decimal("100.00")),  # an exact repeat counts twice
         (101, 2, 11, d(2024, 1, 5), d(2024, 1, 6), None),
         (102, 3, 12, None, d(2024, 2, 1), Decimal("50.50")),
         (103, 9, 13, d(2024, 2, 3), d(2024, 2, 1), Decimal("20.00")),  # unknown client, stay ends before it starts
         (104, None, None, d(2024, 3, 1), d(2024, 3, 9), Decimal("7.00"))],
        "reservation_id bigint, client_id bigint, hotel_id bigint, date_debut date, date_fin date, "
        "prix_total decimal(10,2)")
    return guests, hotels, reservations


def test_namesakes_merge_and_counts_repeat(spark):
    guests, hotels, reservations = _frames(spark)
    got = rows(plan.hotels_per_client(reservations, guests, hotels))
    assert sorted(got, key=str) == sorted([("Ana", "Ritz", "Paris", 3), ("Bo", "Inn", "Paris ", 1)], key=str)


def test_details_and_counts_per_client(spark):
    guests, hotels, reservations = _frames(spark)
    got = rows(plan.reservation_details(reservations, guests, hotels))
    assert sorted((r[0], r[1], r[3], r[8]) for r in got if r[0] == 100) == [(100, "Ana", "Ritz", 100.0)] * 2
    assert sorted(r[0] for r in got) == [100, 100, 101, 102]
    assert rows(plan.reservations_per_client(guests, reservations)) == [(1, "Ana", 2), (2, "Ana", 1), (3, "Bo", 1), (4, None, 0)]
    assert rows(plan.client_spend(reservations)) == [(1, 2, 200.0), (3, 1, 50.5), (9, 1, 20.0), (None, 1, 7.0), (2, 1, None)]


def test_repeat_bookings_and_city_revenue(spark):
    guests, hotels, reservations = _frames(spark)
    assert rows(plan.repeat_booked_hotels(hotels, reservations)) == [("Ritz", "Paris", 3)]
    assert rows(plan.repeat_booked_hotels(hotels, reservations, more_than=3)) == []
    assert rows(plan.revenue_per_city(hotels, reservations)) == [("Paris", 200.0), ("Paris ", 50.5), (None, 20.0)]


def test_revenue_zero_when_unbooked_and_null_nights(spark):
    guests, hotels, reservations = _frames(spark)
    revenue = {r[0]: r[4] for r in rows(plan.revenue_per_hotel(hotels, reservations))}
    assert revenue == {10: 200.0, 11: 0.0, 12: 50.5, 13: 20.0, 14: 0.0}
    nights = {(r[0], r[1]): (r[2], r[3]) for r in rows(plan.hotel_nights(hotels, reservations))}
    assert nights[("Empty", "Lyon")] == (0, None)
    assert nights[("Lodge", None)] == (1, -2)
    assert nights[("Inn", "Paris ")] == (1, None)
    assert nights[("Ritz", "Paris")] == (3, 7)


def test_city_stats_weights_stars_by_booking(spark):
    guests, hotels, reservations = _frames(spark)
    stats = {r[0]: r[1:] for r in rows(plan.city_stats(hotels, reservations))}
    # Paris: hotel 10 (5 stars) booked twice, hotel 11 (3 stars) once -> (5+5+3)/3
    assert stats["Paris"] == (2, 3, round(13 / 3, 6), 200.0, 100.0)
    assert stats["Lyon"] == (1, 0, 4.0, None, None)
    assert stats["Paris "] == (1, 1, None, 50.5, 50.5)


def test_top_spenders_ranks_null_totals_last(spark):
    guests, hotels, reservations = _frames(spark)
    got = rows(plan.top_spenders(guests, reservations, k=3))
    assert [r[0] for r in got] == [1, 3, 2]
    assert got[2][3] is None


def test_anti_and_semi_joins(spark):
    guests, hotels, reservations = _frames(spark)
    assert sorted(r[0] for r in rows(plan.unbooked_hotels(hotels, reservations))) == [14]
    assert [r[0] for r in rows(plan.luxury_hotel_clients(guests, reservations, hotels))] == [1]
    assert rows(plan.long_stays(guests, reservations, more_than=2)) == [(1, "Ana", 100, 3), (1, "Ana", 100, 3)]


def test_monthly_bookings_keeps_null_month(spark):
    guests, hotels, reservations = _frames(spark)
    got = rows(plan.monthly_bookings(reservations))
    assert got[0] == (None, None, 1, 50.5)
    assert (2024, 1, 3, 200.0) in got


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_decimal_mean_equals_avg(spark, data_root, tables):
    from pyspark.sql import functions as F
    from tessera.functions import decimal_mean
    r = spark.read.parquet(f"{data_root}/{tables}/reservations.parquet")
    g = r.groupBy("client_id").agg(F.avg("prix_total").alias("a"),
                                   decimal_mean(F.sum("prix_total"), F.count("prix_total")).alias("b"))
    assert g.schema["a"].dataType == g.schema["b"].dataType
    assert g.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_clean_client_contacts(spark):
    # Contacts made up for the test, in each stored shape.
    guests = spark.createDataFrame(
        [(1, "A", " Ana@X.fr ", "+33 611511910"), (2, "B", "ana@x.fr", "07 95 049585"), (3, "C", "", "0227407856"),
         (4, "D", None, "12345"), (5, "E", "ÉLO@x.fr", None)],
        "client_id bigint, nom string, email string, telephone string")
    got = sorted(rows(plan.clean_client_contacts(guests)))
    assert got == [(1, "A", "ana@x.fr", "0611511910", 2), (2, "B", "ana@x.fr", "0795049585", 2),
                   (3, "C", None, "0227407856", None), (4, "D", None, None, None), (5, "E", "élo@x.fr", None, 1)]


def test_hot_client_through_skew_join(spark):
    from pyspark.sql import functions as F
    # Reservations made up for the test: client 1 holds a third of them.
    reservations = spark.range(18000).select(
        F.col("id").alias("reservation_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).alias("client_id"),
        (F.col("id") % 50).alias("hotel_id"), F.lit(None).cast("date").alias("date_debut"),
        F.lit(None).cast("date").alias("date_fin"), F.lit(10).cast("decimal(10,2)").alias("prix_total"))
    guests = spark.range(1, 1000).select(F.col("id").alias("client_id"), F.concat(F.lit("n"), F.col("id")).alias("nom"),
                                         F.lit(None).cast("string").alias("email"))
    hotels = spark.range(50).select(F.col("id").alias("hotel_id"), F.lit("H").alias("nom"), F.lit(3).alias("etoiles"),
                                    F.lit("Lyon").alias("ville"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        details = plan.reservation_details(reservations, guests, hotels)
        per_client = dict(rows(details.groupBy("nom_client").count()))
        spend = {r[0]: r[3] for r in rows(plan.top_spenders(guests, reservations, k=1))}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert per_client["n1"] == 6000 and sum(per_client.values()) == 18000
    assert spend == {1: 60000.0}
