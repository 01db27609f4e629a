"""Spelling variants, hard negatives and token files against plain Python over all pairs or a whole round trip."""

from __future__ import annotations

import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.negatives import exact_scores, hard_negatives
from tessera.llm.spelling import LEAF, code_points, letter_counts, lowered_runs, near_words, spelling_variants
from tessera.llm.token_files import read_token_files, with_checksums, write_token_files
from tests.llm.rows import documents, odd_documents


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def groups(counts, dominance=10):
    """The result of spelling_variants from all pairs of words."""
    found = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, others in found.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= dominance * counts[word] else None

    def root(word):
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), counts[w], len(found[w]), form[w] and counts[form[w]]) for w in counts}


@pytest.mark.parametrize("cell_words", [30, 8192])
def test_variants_equal_all_pairs(spark, cell_words):
    """Words made up for the test: chains of misspellings, anagrams, repeats of a letter, other scripts and a very long one."""
    pick = random.Random(2)
    stems = ["".join(pick.choices("aeionrst", k=pick.randrange(7, 11))) for _ in range(60)] + ["aaaaaaaa", "наливать", "éÀéÀéÀéÀ", "x" * 5000]
    words = Counter()
    for stem in stems:
        words[stem] += pick.choice([3, 40, 500])
        for _ in range(12):
            at, letter = pick.randrange(len(stem)), pick.choice("aeionrsté")
            other = pick.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:], stem[::-1]])
            words[other] += pick.choice([1, 2, 4, 50])
    words |= {"kitchens": 700, "kitchenz": 60, "kitchnz": 3}  # each a form of the one before
    rows = [(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1), ("", 1), ("short", 1), ("short", 1)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n int"), cell_words=cell_words, sample_rows=200).collect()
    want = groups({w: n for w, n in words.items() if n >= 2 and len(w) >= 7})
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(r[1] is not None and r[1] != r[2] for r in want)


def test_tree_finds_all_counts_in_range():
    pick = np.random.default_rng(4)
    words = letter_counts(pick.integers(95, 106, (700, 9)).astype("<u4"))
    change = words[:, None].astype(int) - words
    for more, less in ((0, 0), (1, 0), (1, 1), (0, 2)):
        fits = (np.maximum(change, 0).sum(axis=2) <= more) & (np.maximum(-change, 0).sum(axis=2) <= less)
        pairs = [(i, j) for a, b in near_words(words, words, more, less) for i, j in zip(a.tolist(), b.tolist())]
        assert set(pairs) == set(zip(*(x.tolist() for x in np.nonzero(fits)))) and len(pairs) == len(set(pairs))
    assert len(words) > 8 * LEAF and code_points(["ab", "éб"], 2).tolist() == [[97, 98], [233, 1073]]


def test_runs_lower_only_plain_letters(spark):
    texts = spark.createDataFrame([("ÀB-cD7 É×K",), ("AbC d_e",), (None,), ("",), ("Kİ Σ",)], "text string")
    assert [r[0] for r in texts.select(lowered_runs(F.col("text"))).collect()] == [["Àb", "cd", "É×k"], ["abc", "d", "e"], None, [], []]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([("once only",), (None,)], "word string")).collect() == []
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_subset_sums_give_inner_products():
    pick = np.random.default_rng(1)
    x = pick.integers(-512, 512, (300, 24))
    bits = np.packbits((x[:, None, :] >> np.arange(10)[:, None] & 1).astype(np.uint8), axis=2, bitorder="little")
    scores = np.concatenate([s for _, s in exact_scores(bits[:7], bits)])
    assert (scores == x @ x[:7].T).all()


def negatives(rows, anchors, low=80, high=100):
    """All scores at once; ``rows`` are (id, vector, label)."""
    want = []
    for anchor, x, label in sorted({(i, tuple(v), g) for i, v, g in rows if anchors(i)}):
        score = lambda r: sum(a * b for a, b in zip(x, r[1]))
        ranked = sorted(((-score(r), r[0], r[2]) for r in rows))
        positives = [(-s, i) for s, i, g in ranked if g == label and i != anchor][:5]
        for p, positive in positives:
            fits = [(-s, i) for s, i, g in ranked if g != label and low * p <= -100 * s <= high * p][:5]
            want += [(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(want)


@pytest.mark.parametrize("block_rows, block_anchors", [(8192, 512), (60, 3)])
def test_negatives_equal_a_full_ranking(spark, block_rows, block_anchors):
    """Vectors made up for the test: close ones, equal scores, repeated ids and rows, and rows that take no part."""
    pick = np.random.default_rng(8)
    base = pick.integers(-90, 90, (12, 11))
    rows = [(i, (base[i % 12] + pick.integers(-30, 30, 11)).tolist(), i % 5) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1], i % 2) for i in range(30)] + [(7, rows[20][1][:4], 2), (10, [0] * 11, 3), (500, [-3] * 11, 9)]
    odd = [(501, None, 1), (502, [None, 1], 1), (503, [1, 2], None), (None, [1, 2], 1)]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows + odd], "vec_id long, embedding array<long>, label int, score int, anchor string")
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block_rows, block_anchors=block_anchors).collect()
    assert sorted(map(tuple, got)) == negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == hard_negatives(table, F.lit(False)).collect() == []


def test_files_give_back_every_id(spark, scratch, ranks):
    """Texts made up for the test: odd characters, an end marker as text, a long one, repeated ids and nulls."""
    texts = ["Hello  world\n", None, "", "a <|endoftext|> b", "ÿ 漢字 ‍ don't 1234", "many words " * 9000] + [f"text {i}" * (i % 9) for i in range(200)]
    docs = documents(spark, texts).repartition(5)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # several files, although there are few rows
    try:
        write_token_files(docs, f"{scratch}/ids", ranks, end_id=2)
    finally:
        spark.conf.set(merging, "true")
    tokenizer = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    stored = read_token_files(spark, f"{scratch}/ids")
    assert [tuple(r) for r in with_checksums(stored).orderBy("doc_id").collect()] == want
    assert stored.where("doc_id = 3").first()["ids"] == [64, 220, 50256, 275, 2]
    files = sorted(f for f in os.listdir(f"{scratch}/ids") if f.endswith(".orc"))
    in_order = [i for f in files for i in orc.ORCFile(f"{scratch}/ids/{f}").read(["doc_id"])["doc_id"].to_pylist()]
    assert in_order == list(range(len(texts))) and len(files) > 1


def test_files_of_odd_documents(spark, scratch, ranks):
    write_token_files(odd_documents(spark), f"{scratch}/ids", ranks, end_id=2)
    got = read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, None, 0, 1, 2, 3, 4, 4, 5] and got[2]["ids"] == [2]
    assert all(b["start"] == a["start"] + a["n_tokens"] for a, b in zip(got, got[1:]))
    write_token_files(odd_documents(spark).limit(0), f"{scratch}/none", ranks, end_id=2)
    assert read_token_files(spark, f"{scratch}/none").collect() == []
