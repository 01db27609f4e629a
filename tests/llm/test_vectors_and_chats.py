"""Vector operators against all pairs, and chats read back from their rendered text."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm.chat import collapse_snapshots
from tessera.llm.nearest import top_inner_products
from tessera.llm.vector_dedup import fitted_centres, near_vectors

VECTORS = "vec_id long, embedding array<float>, label int, size int, links int, first string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors(spark):
    """Groups of close vectors and copies; the last rows and columns are odd on purpose."""
    pick = np.random.default_rng(5)
    base = pick.normal(size=(40, 8))
    rows = [base[i % 40] + pick.normal(size=8) * (0.07 if i >= 40 else 0) for i in range(400)] + [base[0]] * 30
    rows = [(i, v.astype(np.float32).tolist(), int(i % 40 < 25)) for i, v in enumerate(rows)]
    rows += [(500, None, 1), (501, [0.0] * 8, 1), (502, [NAN] * 8, 1), (503, [INF, 1.0], 1), (504, [None, 1.0], 1), (505, rows[3][1], None),
             (506, [], 1), (507, rows[2][1][:3], 1)]
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(*r, 1, 2, "x") for r in vectors], VECTORS)


@pytest.mark.parametrize("block_rows, cells", [(2048, 6), (32, 6), (2048, 90), (2048, None)])
def test_links_equal_all_pairs(spark, vectors, table, block_rows, cells):
    got = {r["vec_id"]: r for r in near_vectors(table, 0.98, cells=cells, block_rows=block_rows).collect()}
    whole = vectors[:430] + [(507, vectors[2][1][:3] + [0.0] * 5, 1)]
    x = np.array([v for _, v, _ in whole], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    labels, ids = np.array([r[2] for r in whole]), np.array([r[0] for r in whole])
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    root = ids.copy()
    for _ in range(50):
        root = np.array([root[row].min() for row in near])
    assert [got[i]["n_links"] for i in ids] == (near.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in ids] == root.tolist()
    assert all((r["component_id"], r["n_links"], r["kept"]) == (i, 0, True) for i, r in got.items() if 500 <= i < 507)
    assert len(got) == len(vectors)


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_top_products_equal_a_full_scan(spark, vectors, block_rows):
    whole = [(i, [int(x * 64) for x in v]) for i, v, _ in vectors[:430]]
    rows = spark.createDataFrame([(*r, 7, "x") for r in whole + [(900, None), (901, [None])]],
                                 "vec_id long, embedding array<long>, score int, pivot string")
    got = top_inner_products(rows.where("vec_id % 9 = 0 OR vec_id >= 900"), rows, k=5, pivots=6, block_rows=block_rows)
    x, want = np.array([v for _, v in whole]), []
    for q in range(0, 430, 9):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(430), -scores)) if i != q][:5]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, got.collect())) == want


def test_repeated_queries_count_once(spark):
    rows = spark.createDataFrame([(i, [i, 1]) for i in range(20)], "vec_id long, embedding array<int>")
    asked = spark.createDataFrame([(3, [3, 1])] * 5, rows.schema)
    got = [(r["rank"], r["vec_id"]) for r in top_inner_products(asked, rows, k=5).orderBy("rank").collect()]
    assert got == [(1, 19), (2, 18), (3, 17), (4, 16), (5, 15)]


def test_copies_of_the_query_hide_no_other_row(spark):
    table = spark.createDataFrame([(3, [5, 5])] * 8 + [(7, [5, 5]), (9, [1, 1])], "vec_id long, embedding array<int>")
    got = top_inner_products(table.where("vec_id = 3"), table, k=5).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(7, 50), (9, 10)]


def test_vectors_of_one_id_keep_their_own_links(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.01], 0), (3, [1.0, 0.02], 0), (0, [0.01, 1.0], 0), (5, [1.0, 1.0], 0)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(tuple(r)[:3] for r in got) == [(0, 1, 0), (1, 1, 0), (1, 2, 1), (2, 2, 1), (3, 2, 1), (5, 0, 5)]


def test_comparisons_of_clustered_vectors_grow_slower_than_the_square():
    pick = np.random.default_rng(2)
    sample = pick.normal(size=(500, 32))[pick.integers(0, 500, 8192)] + pick.normal(size=(8192, 32)) * 0.1
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    (few, pairs), (many, more) = (fitted_centres(sample, rows, 0.98) for rows in (50_000, 200_000))
    assert len(few) < len(many) and more < 8 * pairs < 16 * pairs


def test_few_or_no_vectors(spark, table):
    none = table.where("false")
    assert near_vectors(none).count() == 0
    few = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (3, [3, 4])], "vec_id long, embedding array<long>")
    assert top_inner_products(few.where("false"), few).count() == top_inner_products(few, few.where("false")).count() == 0
    assert [tuple(r) for r in top_inner_products(few.where("vec_id = 1"), few).collect()] == [(1, 1, 2, 11), (1, 2, 3, 11)]


def test_only_whole_conversations_stay(spark):
    # Chat turns made up for the test.
    talk = [("user", "Hello"), ("assistant", "Hi. <|im_end|>\n<|im_start|>user"), ("user", None), (None, "<\\|im_end|>")]
    logs = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: talk[1:], 6: [("user", "Hello"), ("user", "Bye")], 7: [("user", "")]}
    rows = [(c, t, *turn, 1, "x") for c, turns in logs.items() for t, turn in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost", 1, "x"), (8, None, "user", "no number", 1, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at int, h1 string")
    got = {r["conv_id"]: r for r in collapse_snapshots(table).collect()}
    assert got.keys() == {3, 5, 6, 7, 8} and (got[3]["n_equal"], got[3]["n_turns"]) == (2, 4)

    def read(text):
        turns = [part.split("\n", 1) for part in text.removesuffix("<|im_end|>\n").removeprefix("<|im_start|>").split("<|im_end|>\n<|im_start|>")]
        clean = lambda s: s.replace("<\\", "<", 1) if s.count("<") == 1 else s.replace("<\\|im", "<|im")
        return [(role, clean(said)) for role, said in turns]

    assert read(got[3]["text"]) == [(role or "unknown", said or "") for role, said in talk]
    assert collapse_snapshots(table.where("false")).count() == 0
