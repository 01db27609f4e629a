"""Clients entered twice and the film artists' network, against plain Python over all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tessera.jobs import films
from tessera.operators import triangle_counts
from tessera.plans.clients import duplicate_clients

GUESTS = "client_id bigint, nom string, email string, telephone string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _groups(guests):
    """Links between all pairs that share a contact, followed to the smallest id."""
    clean = lambda s: re.sub(r"^\s+|\s+$", "", s or "").lower()
    people, sharing = {}, defaultdict(set)
    for client, name, email, phone in guests:
        people[client] = clean(name)
        phone = re.sub("[^0-9]", "", re.sub(r"^\+33", "0", clean(phone)))
        for contact in (("email", clean(email)), ("phone", phone)):
            if contact[1] and people[client]:
                sharing[contact].add(client)
    root = {c: c for c in people}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for clients in sharing.values():
        for a, b in combinations(clients, 2):
            if edits(people[a], people[b]) <= 2:
                a, b = sorted((find(a), find(b)))
                root[b] = a
    sizes = Counter(find(c) for c in people)
    return {(c, find(c), sizes[find(c)]) for c in people if sizes[find(c)] > 1}


@pytest.mark.parametrize("few_names", [0, 50])
def test_groups_equal_all_pairs(spark, few_names):
    """Clients made up for the test: misspelt, namesakes, agencies with many clients, missing and odd values."""
    pick = random.Random(3)
    names = ["Anne Marchand", "Paul Petit", "Li", "Jo", "Éva Müller", "Marc-Antoine de la Tour", "A"]

    def misspelt(name):
        for _ in range(pick.randrange(4)):
            at, letter = pick.randrange(len(name) + 1), pick.choice("aeé -")
            name = pick.choice([name[:at] + letter + name[at:], name[:at] + name[at + 1:], name[:at] + letter + name[at + 1:]])
        return pick.choice([name, f" {name.upper()}\t"])

    rows = [(i, misspelt(pick.choice(names)), pick.choice([None, "", " ", "agency@x.example", f" P{i % 40}@X.example"]),
             pick.choice([None, "n/a", "+33 1 99", "01 99", f"0{i % 30}-00", f"+33{i % 30}00"])) for i in range(-60, 240)]
    rows += [(1000, None, "agency@x.example", None), (1001, "  ", "agency@x.example", None)]
    got = duplicate_clients(spark.createDataFrame(rows, GUESTS), few_names=few_names).collect()
    want = _groups(rows)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 50


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_groups_of_whole_tables(spark, data_root, tables):
    table = spark.read.parquet(f"{data_root}/{tables}/guests.parquet").select("client_id", "nom", "email", "telephone")
    assert {tuple(r) for r in duplicate_clients(table).collect()} == _groups([tuple(r) for r in table.collect()])
    assert duplicate_clients(table.limit(0)).collect() == []


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_triangles_equal_a_count_over_all_pairs(spark, data_root, tables):
    linked = defaultdict(set)
    for r in spark.read.parquet(f"{data_root}/{tables}/films.parquet").select("actors").collect():
        for a, b in combinations({a["id"] for a in r["actors"] or [] if a is not None} - {None}, 2):
            linked[a].add(b)
            linked[b].add(a)
    want = {}
    for artist, others in linked.items():
        pairs = sum(b in linked[a] for a, b in combinations(others, 2))
        want[artist] = (len(others), pairs, pairs / (len(others) * (len(others) - 1) / 2) if len(others) > 1 else None)
    got = films.cast_triangles(spark, f"{data_root}/{tables}").collect()
    assert {r["artist_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert sum(r["linked_pairs"] for r in got) % 3 == 0


def test_a_node_linked_to_all_others(spark):
    edges = spark.createDataFrame([(0, i) for i in range(1, 300)] + [(i, i + 1) for i in range(1, 299)], "a int, b int")
    got = {r["node"]: (r["degree"], r["triangles"]) for r in triangle_counts(edges).collect()}
    assert got[0] == (299, 298) and got[1] == (2, 1) and got[2] == (3, 2) and len(got) == 300
    assert triangle_counts(edges.limit(0)).collect() == []
