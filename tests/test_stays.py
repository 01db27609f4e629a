"""Stays over time, against plain Python on whole tables and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tessera.jobs import bookings as jobs
from tessera.plans import stays as plan
from tests.compare import rows

SCHEMA = ("reservation_id bigint, client_id bigint, hotel_id bigint, date_debut date, date_fin date, "
          "prix_total decimal(10,2)")


def _counted(reservations, key):
    once = {r["reservation_id"]: r for r in reservations}.values()
    return [r for r in once if r[key] is not None and r["date_debut"] and r["date_fin"]
            and r["date_fin"] > r["date_debut"]]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture()
def reservations(spark, folder):
    return spark.read.parquet(f"{folder}/reservations.parquet").collect()


def test_calendar_counts_every_night(spark, folder, reservations):
    want = Counter((r["hotel_id"], r["date_debut"] + dt.timedelta(n)) for r in _counted(reservations, "hotel_id")
                   for n in range((r["date_fin"] - r["date_debut"]).days))
    got = jobs.hotel_occupancy_calendar(spark, folder).collect()
    assert {(r["hotel_id"], r["night"]): r["rooms"] for r in got} == want and len(got) == len(want)


def test_trips_join_touching_stays(spark, folder, reservations):
    stays = defaultdict(list)
    for r in _counted(reservations, "client_id"):
        stays[r["client_id"]].append(r)
    want = []
    for client, own in stays.items():
        trips = []
        for r in sorted(own, key=lambda r: r["date_debut"]):
            if trips and r["date_debut"] <= max(s["date_fin"] for s in trips[-1]):
                trips[-1].append(r)
            else:
                trips.append([r])
        for t in trips:
            prices = [s["prix_total"] for s in t if s["prix_total"] is not None]
            want.append((client, t[0]["date_debut"], max(s["date_fin"] for s in t), len(t),
                         len({s["hotel_id"] for s in t} - {None}), sum(prices) if prices else None))
    assert Counter(tuple(r) for r in jobs.client_trips(spark, folder).collect()) == Counter(want)


def test_retention_follows_first_months(spark, folder, reservations):
    months = defaultdict(set)
    for r in reservations:
        if r["client_id"] is not None and r["date_debut"]:
            months[r["client_id"]].add(12 * r["date_debut"].year + r["date_debut"].month - 1)
    active = Counter((min(m), one - min(m)) for m in months.values() for one in m)
    want = {(dt.date(c // 12, c % 12 + 1, 1), later, active[c, 0], n, round(n / active[c, 0], 6))
            for (c, later), n in active.items()}
    got = rows(jobs.client_retention(spark, folder))
    assert set(got) == want and len(got) == len(want)


@pytest.mark.parametrize("large_client", [0, 3, 200])
def test_shared_clients_do_not_depend_on_the_split(spark, folder, reservations, large_client):
    visitors = defaultdict(set)
    for r in reservations:
        if r["client_id"] is not None and r["hotel_id"] is not None:
            visitors[r["hotel_id"]].add(r["client_id"])
    want = set()
    for hotel, own in visitors.items():
        shared = sorted((-len(own & other), h) for h, other in visitors.items() if h != hotel and own & other)
        want |= {(hotel, place, h, -n) for place, (n, h) in enumerate(shared[:5], 1)}
    table = spark.read.parquet(f"{folder}/reservations.parquet")
    got = rows(plan.hotels_booked_together(table, large_client=large_client))
    assert set(got) == want and len(got) == len(want)


def test_hopeless_pairs_are_not_looked_up(spark, monkeypatch):
    """Made up: ten towns of four hotels. Five clients a town book all its hotels, one client books the first
    hotel of every town, and an agency books everywhere. Only the hotels of a town can be each other's best."""
    visits = [(5 * town + n, 10 * town + hotel) for town in range(10) for n in range(5) for hotel in range(4)]
    visits += [(100, 10 * town) for town in range(10)] + [(200, 10 * town + hotel) for town in range(10) for hotel in range(4)]
    table = spark.createDataFrame([*visits, *visits[:70], (None, 3), (None, 13), (7, None), (None, None)], "client_id long, hotel_id long")
    asked, search = [], plan.largest_overlaps
    monkeypatch.setattr(plan, "largest_overlaps", lambda sets, wanted, keep: asked.append(wanted.count()) or search(sets, wanted, keep))
    got = rows(plan.hotels_booked_together(table, k=3, large_client=20))
    assert set(got) == {(10 * town + a, place, 10 * town + b, 6) for town in range(10) for a in range(4)
                        for place, b in enumerate([b for b in range(4) if b != a], 1)} and len(got) == 120
    assert asked == [120]


def test_one_night_separates_trips(spark):
    d = dt.date
    made_up = spark.createDataFrame(
        [(1, 7, 10, d(2024, 1, 1), d(2024, 1, 9), Decimal("5.00")), (2, 7, 11, d(2024, 1, 2), d(2024, 1, 3), None),
         (2, 7, 11, d(2024, 1, 2), d(2024, 1, 3), None),  # a copy
         (3, 7, None, d(2024, 1, 9), d(2024, 1, 10), Decimal("1.50")),  # begins on the day that the first ends
         (4, 7, 10, d(2024, 1, 11), d(2024, 1, 12), None), (5, 7, 10, d(2024, 1, 5), d(2024, 1, 5), None)], SCHEMA)
    assert sorted(tuple(r) for r in plan.client_trips(made_up).collect()) == [
        (7, d(2024, 1, 1), d(2024, 1, 10), 3, 2, Decimal("6.50")), (7, d(2024, 1, 11), d(2024, 1, 12), 1, 1, None)]
    empty = made_up.limit(0)
    for query in (plan.client_trips, plan.hotel_occupancy_calendar, plan.client_retention, plan.hotels_booked_together):
        assert query(empty).collect() == []
