"""Small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from tessera.plans import bookings, flights, payroll
from tests.compare import rows


def _valid(spark, made_up):
    """Rows of (year, carrier, day_of_week, arr_delay), all flown."""
    table = spark.createDataFrame([(*r, 0) for r in made_up], "year int, carrier string, day_of_week int, arr_delay int, cancelled int")
    return flights.valid_flights(table)


def test_popularity_is_the_mean_of_yearly_logs(spark):
    valid = _valid(spark, [(2020, "A", 1, 0)] * 10 + [(2021, "A", 1, 0)] * 1000 + [(2020, "B", 1, 0)] * 100 + [(2021, None, 1, 0)])
    assert rows(flights.carrier_popularity(valid)) == [("A", 2, 2.0, 1.0, 3.0), ("B", 1, 2.0, 2.0, 2.0), (None, 0, 0.0, 0.0, 0.0)]
    assert math.log10(1000) == 3


def test_weekdays_count_only_late_arrivals(spark):
    valid = _valid(spark, [(2020, "A", 1, 16), (2020, "A", 1, 15), (2021, "B", 1, None), (2021, "B", 1, 200), (2020, "A", 7, -5), (2020, "A", 7, 0)])
    assert sorted(rows(flights.delays_by_weekday(valid))) == [(1, 4, 2, 0.5), (7, 2, 0, 0.0)]


def test_employees_get_the_name_of_their_department(spark):
    staff = spark.createDataFrame([(1, "Roy", "Eve", 10, "Metz", 5.0), (2, "Roy", "Max", 99, "Metz", 5.0), (3, None, "Zoé", 20, None, None),
                                   (4, "Kim", "Bo", None, "Metz", 5.0)],
                                  "id bigint, nom string, prenom string, depno int, region string, salaire double")
    places = spark.createDataFrame([(10, "Sales"), (20, None), (30, "Empty")], "depno int, name string")
    assert rows(payroll.employees_with_dept(staff, places)) == [(1, "Roy", "Eve", "Sales", "Metz", 5.0), (3, None, "Zoé", None, None, None)]


def test_stay_lengths_keep_odd_ones_apart(spark):
    d = dt.date
    hotels = spark.createDataFrame([(1, "Metz"), (2, "Metz"), (3, None)], "hotel_id bigint, ville string")
    stays = spark.createDataFrame([(1, d(2024, 2, 28), d(2024, 3, 1)), (2, d(2024, 1, 1), d(2024, 1, 3)), (2, d(2024, 1, 3), d(2024, 1, 1)),
                                   (1, None, d(2024, 1, 1)), (3, d(2024, 1, 1), d(2024, 1, 1)), (9, d(2024, 1, 1), d(2024, 1, 2))],
                                  "hotel_id bigint, date_debut date, date_fin date")
    assert set(rows(bookings.stay_length_by_city(hotels, stays))) == {("Metz", 2, 2), ("Metz", -2, 1), ("Metz", None, 1), (None, 0, 1)}
