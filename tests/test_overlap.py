"""Common members of sets, against plain set intersections."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.overlap import largest_overlaps
from tessera.plans.stays import hotels_booked_together


@pytest.mark.parametrize("block_sets", [7, 1000])
def test_best_and_wanted_overlaps(spark, block_sets):
    """Sets made up for the test; their members lie in several bitmaps, and one set is far larger."""
    draw = random.Random(3)
    sets = {3 * i: {draw.choice([0, 5, 40_000, 2 ** 33]) + draw.randrange(60) for _ in range(draw.randrange(1, 40))}
            for i in range(30)} | {500: set(range(70_000)), 501: {10 ** 9}}
    wanted = {(0, 3), (3, 0), (6, 501), (87, 30), (9, 9)}
    got = largest_overlaps(spark.createDataFrame([(i, sorted(m)) for i, m in sets.items()], "id long, members array<long>"),
                           spark.createDataFrame([*wanted, (0, 3)], "a long, b long"), 4, block_sets).collect()
    found = {(r["a"], r["b"]): r["common"] for r in got}
    assert len(found) == len(got) and all(n == len(sets[a] & sets[b]) > 0 for (a, b), n in found.items())
    assert {(a, b) for a, b in wanted if sets[a] & sets[b]} <= set(found)
    for a, own in sets.items():
        best = sorted((b for b in sets if own & sets[b]), key=lambda b: (-len(own & sets[b]), b))[:4]
        assert {(a, b) for b in best} <= set(found)


def test_no_sets(spark):
    none = spark.createDataFrame([], "id long, members array<long>")
    assert largest_overlaps(none, spark.createDataFrame([], "a long, b long"), 3).collect() == []


def test_many_large_clients_give_no_row_per_pair_of_hotels(spark):
    """1,500 hotels made up for the test, each with its own choice among 300 clients that book hundreds of them."""
    visits = (spark.range(1500).withColumnRenamed("id", "hotel_id").crossJoin(spark.range(300).withColumnRenamed("id", "client_id"))
              .where(F.pmod(F.xxhash64("hotel_id", "client_id"), F.lit(3)) == 0))
    own = {}
    for r in visits.collect():
        own.setdefault(r["hotel_id"], set()).add(r["client_id"])
    sets = spark.createDataFrame([(h, sorted(c)) for h, c in own.items()], "id long, members array<long>")
    rows = largest_overlaps(sets, spark.createDataFrame([], "a long, b long"), 6).count()
    assert rows <= 1500 * 2 * 6 < 1500 * 1499 / 100
    got = {(r["hotel_id"], r["place"]): (r["other_hotel_id"], r["shared_clients"]) for r in hotels_booked_together(visits).collect()}
    assert len(got) == 1500 * 5
    for hotel in (0, 700, 1499):
        best = sorted((-len(own[hotel] & c), h) for h, c in own.items() if h != hotel)[:5]
        assert [got[hotel, place] for place in range(1, 6)] == [(h, -n) for n, h in best]
