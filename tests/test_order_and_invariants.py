"""Row order of ordered results, and invariants tying analyses together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.jobs import bookings, films, flights, payroll, words
from tessera.plans import flights as flight_plan
from tests.compare import rows


def _low(v):
    """Sort key with nulls before every value."""
    return (v is not None, v if v is not None else 0)


def _high(v):
    """Descending sort key with nulls after every value."""
    return (v is None, -v if v is not None else 0)


ORDERED = [
    (bookings.reservations_per_client, lambda r: _high(r[2])),
    (bookings.revenue_per_hotel, lambda r: _high(r[4])),
    (bookings.monthly_bookings, lambda r: (_low(r[0]), _low(r[1]))),
    (bookings.client_spend, lambda r: (_high(r[1]), _high(r[2]))),
    (payroll.avg_salary_by_dept, lambda r: _low(r[0])),
    (payroll.high_earners, lambda r: _high(r[5])),
    (payroll.payroll_by_city, lambda r: _high(r[1])),
    (films.films_by_director, lambda r: _high(r[1])),
    (films.films_with_cast, lambda r: _low(r[2])),
    (flights.airport_traffic_by_year, lambda r: (_low(r[0]), _high(r[2]))),
    (flights.carrier_delays_by_month, lambda r: (_low(r[1]), _low(r[2]), _high(r[5]))),
    (flights.carrier_popularity, lambda r: _high(r[2])),
    (flights.worst_carriers, lambda r: _high(r[3])),
    (flights.longest_routes, lambda r: _high(r[2])),
    (words.clean_word_count, lambda r: _high(r[1])),
]


@pytest.mark.parametrize("job,key", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_rows_come_in_stated_order(spark, data_root, job, key):
    got = [tuple(r) for r in job(spark, f"{data_root}/odd").collect()]
    assert [key(r) for r in got] == sorted(key(r) for r in got)


def test_flight_invariants(spark, medium):
    valid = flight_plan.valid_flights(spark.read.parquet(f"{medium}/flights.parquet"))
    n = valid.count()
    assert flight_plan.airport_traffic_by_year(valid).agg(F.sum("flight_count")).first()[0] == 2 * n
    by_year = {r[0]: r[1:3] for r in rows(flight_plan.delays_by_year(valid))}
    rolled = (flight_plan.delays_by_month(valid).groupBy("year")
              .agg(F.sum("total_flights"), F.sum("delayed_flights")).collect())
    assert {r[0]: (r[1], r[2]) for r in rolled} == by_year
    assert sum(r[2] for r in rows(flight_plan.carrier_volume_by_year(valid))) == n


def test_one_role_row_per_cast_entry(spark, medium):
    f = spark.read.parquet(f"{medium}/films.parquet").where(F.col("country") == "US")
    entries = sum(len(r["actors"] or []) for r in f.select("actors").collect())
    assert films.film_roles(spark, medium).count() == entries
