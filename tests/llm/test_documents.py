"""Operators on documents against plain Python versions of the same rules."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.licenses import license_mentions
from tessera.llm.line_dedup import drop_shared_lines
from tessera.llm.mixing import mix_sources, mixing_exponent
from tessera.llm.packing import B, K1, LexicalIndex, Statistics, fill, pack_documents
from tessera.llm.quality import fit_quality, marginals, quality_of
from tessera.llm.simhash import close_pairs, fingerprint, simhash_groups
from tessera.llm.surrogates import replace_personal_data
from tessera.llm.tokens import token_ids
from tests.llm.rows import DOCS, documents, odd_documents

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_shared_lines_stay_in_the_last_document(spark):
    common = "This line is long enough to be compared, É included"
    texts = [f"{prose(i, 4)}\n  {common.upper() if i % 2 else common}\t\nshort\n{common if i == 6 else 'end'}" for i in range(7)]
    texts += [f"{'x' * 40}\n{i}" for i in range(4)] + [f"{'y' * 39}\n{i}" for i in range(6)]
    ascii_lower = lambda s: "".join(c.lower() if c.isascii() else c for c in s)
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            holders[key(line)].add(i)
    shared = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and i != max(holders[key(line)])
    got = {r["doc_id"]: r for r in drop_shared_lines(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        kept = [line for line in lines if not shared(i, line)]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert got[6]["text"] == texts[6] and got[5]["row"] == "x"


def test_fingerprint_counts_bits_of_all_shingles():
    text = "One two  three\tFOUR one two three É"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)]
    assert fingerprint(text.encode()) % 2**64 == sum(1 << b for b, on in enumerate(bits) if on)
    assert fingerprint(b"One two") % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None) == fingerprint(b" \n") == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bit_planes_find_the_pairs_of_a_plain_count(radius):
    pick = np.random.default_rng(radius)
    prints = pick.integers(0, 2**64, 200, dtype=np.uint64)
    for i in range(100):
        flips = pick.choice(64, pick.integers(0, 9), replace=False)
        prints[100 + i] = prints[i] ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64), initial=np.uint64(0))
    apart = np.bitwise_count(prints[:, None] ^ prints)
    want = {(i, j) for i, j in zip(*np.nonzero(apart <= radius)) if i < j}
    assert set(zip(*(x.tolist() for x in close_pairs(prints, radius)))) == want


def test_simhash_groups_equal_components_of_all_pairs(spark):
    texts = [prose(i % 30, 60) + (f" extra{i}" if i % 3 else "") for i in range(120)] + ["", None, "one"]
    got = {r["doc_id"]: r for r in simhash_groups(documents(spark, texts), block_rows=16).collect()}
    prints = np.array([fingerprint((t or "").encode()) for t in texts]).view(np.uint64)
    first = list(range(len(texts)))
    for _ in texts:
        for i, j in zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)):
            first[i] = min(first[i], first[j])
    assert [got[i]["component_id"] for i in range(len(texts))] == first
    assert [got[i]["fingerprint"] for i in range(len(texts))] == prints.view(np.int64).tolist()


def test_line_marginals_equal_a_sum_over_all_labellings():
    pick = np.random.default_rng(3)
    lengths, moves = np.array([3, 1, 4]), pick.normal(size=(2, 2))
    scores = pick.normal(size=8)
    got, pairs = marginals(scores, lengths, moves)
    want, expected, start = [], np.zeros((2, 2)), 0
    for n in lengths:
        labels = np.array([[k >> i & 1 for i in range(n)] for k in range(2**n)])
        weight = np.exp(labels @ scores[start:start + n] + [sum(moves[a, b] for a, b in zip(y, y[1:])) for y in labels])
        weight /= weight.sum()
        want += (weight @ labels).tolist()
        for y, w in zip(labels, weight):
            for a, b in zip(y, y[1:]):
                expected[a, b] += w
        start += n
    assert np.allclose(got, want) and np.allclose(pairs, expected)


def test_quality_on_held_out_documents(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 3 <> 0"), steps=60)
    scored = docs.join(labels.where("doc_id % 3 = 0"), "doc_id").select("quality", quality_of("text", model)["score"].alias("s"))
    right = [(r["s"] >= 0.5) == (r["quality"] == 1) for r in scored.collect()]
    assert len(right) > 100 and sum(right) / len(right) > 0.95


def test_pieces_give_back_every_token(spark, ranks):
    texts = [prose(i, n) for i, n in enumerate([3, 400, 1500, 90, 90, 700, 20, 260])] + ["", None, "<|endoftext|> ÿ 漢字"]
    rows = pack_documents(documents(spark, texts), ranks, length=256, shard_docs=4).collect()
    tokenizer = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [t for _, ids, _ in sorted(pieces[i]) for t in ids] == want and pieces[i][0][2] == len(want)
    sizes = []
    for parts in windows.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        sizes.append(sum(n for _, n in parts))
    assert max(sizes) == 256 and sum(s < 256 for s in sizes) <= 4


def test_a_row_repeated_very_often_is_packed_in_parts(spark, ranks):
    docs = spark.range(900).selectExpr("1L AS doc_id", "'seven short words of one repeated row' AS text")
    pieces = pack_documents(docs, ranks, length=64, shard_docs=20).toPandas()
    assert (pieces["start"] == 0).sum() == 900
    ends = (pieces["offset"] + pieces["length"]).groupby(pieces["sequence_id"]).max()
    assert (pieces.groupby("sequence_id")["length"].sum() == ends).all() and ends.max() == 64


def test_windows_hold_lexical_neighbours(spark, ranks):
    topics = ["copper tin zinc alloy furnace smelter", "violin cello sonata quartet bow string"]
    texts = [" ".join(random.Random(i).choices(topics[i % 2].split(), k=60)) for i in range(40)]
    windows = defaultdict(list)
    for r in pack_documents(documents(spark, texts), ranks, length=512).collect():
        windows[r["sequence_id"]].append(r["doc_id"] % 2)
    assert sum(max(Counter(w).values()) for w in windows.values()) / sum(map(len, windows.values())) > 0.8


def test_neighbours_meet_although_there_are_many_shards(spark, ranks):
    pick = random.Random(5)
    texts = [" ".join(pick.choices([f"{WORDS[i % 16]}{w}" for w in ("ford", "wick", "ham", "stead", "burgh")], k=60)) for i in range(640)]
    windows = defaultdict(list)
    for r in pack_documents(documents(spark, texts), ranks, length=1024, shard_docs=40).collect():
        windows[r["sequence_id"]].append(r["doc_id"] % 16)
    assert sum(max(Counter(w).values()) for w in windows.values()) / sum(map(len, windows.values())) > 0.8


def test_long_documents_are_matched_by_all_their_words(spark, ranks):
    # The first 256 tokens tell what a document is about; what is left after them is the same in all.
    topics = ["copper tin zinc alloy furnace smelter", "violin cello sonata quartet bow string"]
    texts = [" ".join(random.Random(i).choices(topics[i // 2 % 2].split(), k=150)) + " and so on" * 40 for i in range(40)]
    windows = defaultdict(list)
    for r in pack_documents(documents(spark, texts), ranks, length=256).where("start >= 256").collect():
        windows[r["sequence_id"]].append(r["doc_id"] // 2 % 2)
    assert sum(max(Counter(w).values()) for w in windows.values()) / sum(map(len, windows.values())) > 0.9


def test_windows_of_short_texts_hold_neighbours_only(spark, ranks):
    texts = [" ".join(random.Random(i).choices([f"{WORDS[i % 8]}{w}" for w in ("ford", "wick", "ham", "stead")], k=6)) for i in range(400)]
    windows = defaultdict(list)
    for r in pack_documents(documents(spark, texts), ranks, length=512).collect():
        windows[r["sequence_id"]].append(r["doc_id"] % 8)
    assert sum(max(Counter(w).values()) for w in windows.values()) / sum(map(len, windows.values())) > 0.8


def lexical_rows(docs):
    """Rows as the index takes them, of documents given as lists of token numbers."""
    found = [np.unique(np.array(d, "<u4"), return_counts=True) for d in docs]
    return pd.DataFrame({"terms": [t.tobytes() for t, _ in found], "counts": [c.astype("<u4").tobytes() for _, c in found],
                         "doc_tokens": [len(d) for d in docs]})


def test_neighbours_come_in_the_order_of_bm25():
    pick = random.Random(3)
    docs = [[min(int(pick.expovariate(0.05)), 199) for _ in range(pick.randrange(5, 60))] for _ in range(150)]
    spread = np.bincount([t for d in docs for t in set(d)], minlength=200)
    mean, unused = float(np.mean([len(d) for d in docs])), np.array([i % 4 > 0 for i in range(150)])
    index = LexicalIndex(lexical_rows(docs), Statistics(150, mean, spread))
    for turn in range(2):
        for seed in range(0, 150, 7):
            score = {}
            for i in np.flatnonzero(unused).tolist():
                score[i] = sum(np.log(1 + (150 - spread[t] + 0.5) / (spread[t] + 0.5)) * docs[i].count(t) * (K1 + 1)
                               / (docs[i].count(t) + K1 * (1 - B + B * len(docs[i]) / mean))
                               for t in set(docs[seed]) & set(docs[i]) if 2 <= spread[t] <= 75)
            got = list(index.neighbours(seed, unused))
            assert sorted(got) == [i for i in score if score[i] > 0]
            assert np.allclose([score[i] for i in got], sorted((x for x in score.values() if x > 0), reverse=True))
        index.keep(unused)


def test_searches_leave_out_what_is_already_packed():
    docs = [np.array([i % 10, 10 + i % 7, 17 + i % 3] * 4, "<u4") for i in range(300)]
    index = LexicalIndex(lexical_rows(docs), Statistics(300, 12.0, np.bincount(np.concatenate([np.unique(d) for d in docs]))))
    before = len(index.held)
    assert sorted({p[0] for p in fill(docs, np.arange(300), index, 32)}) == list(range(300))
    assert before == 900 and len(index.held) < before / 10


def test_texts_are_split_as_the_tokenizer_does(ranks):
    pick, tokenizer = random.Random(6), Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    parts = [*" \t\n\r\x1c\x85\xa0\u3000'sdmtlvreSDab1९Ⅷ½.,!é漢\u0301\u200d😀\x00", "  ", "\n\n", "'ll", "'ve", " '", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randrange(60)))
        assert token_ids(ranks, text, 0).tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [0]


def test_license_phrases_and_notices(spark):
    texts = ["Released under the MIT License. MIT-license; permit licenses", "Licenced under the Apache Lcense, Version 2.0",
             "nothing", None, "é MIT  \n License" + " word" * 3 + " CC BY 4.0"]
    got = [license_mentions(documents(spark, texts)).where(F.col("doc_id") == i).first() for i in range(len(texts))]
    for row, text in zip(got, texts):
        words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w]
        at = [i for i in range(len(words)) for p in ("mit license", "cc by", "apache license") if words[i:i + 2] == p.split()]
        assert (row["n_words"], row["n_base"]) == (len(words), len(at))
        assert (row["first_word"], row["last_word"]) == (min(at, default=None), max(at, default=None))
    assert got[1]["labels"] == "apache-2.0" and got[1]["spans"][0]["edits"] == 2 and 0.9 < got[1]["score"] < 1
    assert got[4]["base_labels"] == "cc-by,mit" and got[2]["score"] == 0 and got[2]["labels"] == ""


def test_notices_that_follow_each_other_are_all_found(spark):
    gpl = "Licensed under the GNU General Public License version "
    texts = [f"{gpl}3. {gpl}2.", "Licensed under CC BY-SA 4.0. Licensed under CC BY-NC 4.0.", "Released under the MIT License. " * 4]
    got = {r["doc_id"]: [s["label"] for s in r["spans"]] for r in license_mentions(documents(spark, texts)).collect()}
    assert got == {0: ["gpl-3.0", "gpl-2.0"], 1: ["cc-by-sa-4.0", "cc-by-nc-4.0"], 2: ["mit"] * 4}


def test_like_notices_of_other_licenses_get_no_label(spark):
    texts = ["Licensed under CC BY-ND 4.0", "Licensed under the Apache License, Version 1.1", "Licensed under the GNU General Public License version 1",
             "released under the MPL license", "Licensed under CC BY-NC-SA 4.0.", "licensed under the GNU Afero General Public License",
             "Lisensed under the ISC licence;", "licensed undr the GNU Affero General Publik License"]
    got = {r["doc_id"]: r["labels"] for r in license_mentions(documents(spark, texts)).collect()}
    assert got == {0: "cc-by,cc-by-nd-4.0", 1: "apache", 2: "gpl", 3: "", 4: "cc-by,cc-by-nc-sa-4.0", 5: "", 6: "isc", 7: "agpl"}


def test_notice_spans_equal_an_edit_distance_search(spark):
    """Notices misspelt for the test, among other words; each is compared with every stretch of the text."""
    pick, notice = random.Random(4), "redistribution and use in source and binary forms"

    def edits(part):
        row = list(range(len(part) + 1))
        for i, x in enumerate(notice, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(part, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row

    texts = []
    for i in range(40):
        letters = list(notice)
        for _ in range(i % 7):
            at = pick.randrange(len(letters))
            letters[at] = pick.choice(["", "q", letters[at] + "q"])
        texts.append(f"{prose(i, 5)} {''.join(letters)} {prose(i + 99, 5)}")
    for r in license_mentions(documents(spark, texts)).collect():
        text = f" {texts[r['doc_id']]} "
        best = min(min(edits(text[start:start + len(notice) + 5])) for start in range(len(text)))
        assert [s["edits"] for s in r["spans"]] == ([best] if best <= len(notice) // 12 else [])


def test_stand_ins_keep_format_identity_and_distinctness(spark):
    # All persons, addresses and numbers are made up for the test.
    texts = ["Write to Ann.Lee7@mail.example.org, ANN.LEE7@MAIL.EXAMPLE.ORG or +1 (504) 555-2652 192.0.2.77 now",
             "Card 4111 1111 1111 1111 of Mr. John Smith and Mrs Ada Smith, again +15045552652", "Plain text 12.5 v1.2, 1999-2004"]
    texts += [f"a{i}@x.example.org" for i in range(10)] + [f"{c}@y.example.org" for c in "abcdefghijklmnopqrstuvwxyz"]
    got = {r["doc_id"]: r["text"] for r in replace_personal_data(documents(spark, texts), "secret").collect()}
    first, second = got[0].split(), got[1].split()
    assert first[2].rstrip(",").lower() == first[3].lower() and first[3].isupper() and first[2] != texts[0].split()[2]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} \d+\.\d+\.\d+\.\d+", " ".join(first[5:9])) and "555-2652" not in got[0]
    card = "".join(second[1:5])
    assert sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(card)) % 10 == 0 and card != "4" + "1" * 15
    assert second[8] == second[12].rstrip(",") != "Smith" and second[11].endswith("a") and second[6] == "Mr."
    assert second[-1] == "+" + re.sub(r"\D", "", " ".join(first[5:8]))
    assert got[2] == texts[2]
    assert len({got[i] for i in range(3, len(texts))}) == len(texts) - 3


def test_names_are_replaced_wherever_they_stand(spark):
    # All persons are made up for the test.
    texts = ["Mr. John Smith called. Later Smith wrote again, SMITH's letter; a smith, Smithson and John", "Smith is no known person here"]
    got = {r["doc_id"]: r["text"] for r in replace_personal_data(documents(spark, texts), "secret").collect()}
    given, surname = re.match(r"Mr\. (\w+) (\w+) called", got[0]).groups()
    assert {given, surname}.isdisjoint({"John", "Smith"}) and got[1] == texts[1]
    assert got[0] == (f"Mr. {given} {surname} called. Later {surname} wrote again, {surname.upper()}'s letter; "
                      f"a smith, Smithson and {given}")


def test_long_keys_go_and_version_and_book_numbers_stay(spark):
    # Keys and numbers made up for the test.
    texts = ["sk-" + "aB3" * 100 + " end", "0f" * 150, "Release 10.2.0.1, version 1.2.3.4 and host 10.2.0.1", "ISBN 978-3-16-148410-0 or 9783161484100",
             "Call +49 30 1234567 or +351 21 123 4567"]
    got = {r["doc_id"]: r["text"] for r in replace_personal_data(documents(spark, texts), "secret").collect()}
    assert "aB3aB3" not in got[0] and got[0].endswith(" end") and len(got[0]) == len(texts[0]) and "0f0f0f" not in got[1] and len(got[1]) == 300
    assert got[2].startswith("Release 10.2.0.1, version 1.2.3.4 and host ") and not got[2].endswith("10.2.0.1") and got[3] == texts[3]
    assert re.fullmatch(r"Call \+49 \d\d \d{7} or \+351 \d\d \d{3} \d{4}", got[4]) and "1234567" not in got[4]


def test_a_budget_keeps_to_the_repeats_allowed(spark):
    docs = documents(spark, ["ten words " * 5] * 400, {i: "big" if i < 300 else "small" if i < 310 else "mid" for i in range(400)})
    with pytest.raises(ValueError, match="repeat a source"):
        mix_sources(docs, max_repeats=3, budget=12_000)
    spent = Counter(r["source"] for r in mix_sources(docs, max_repeats=3, budget=3_000, block_tokens=100).collect())
    assert spent["small"] <= 33


def test_source_mix_meets_its_weights(spark):
    sources = {i: "big" if i < 300 else "mid" if i < 380 else "small" for i in range(400)}
    docs = documents(spark, ["ten words " * 5] * 400, sources)
    drawn = mix_sources(docs, entropy_share=0.9, max_repeats=8, block_tokens=100).collect()
    spent = Counter(r["source"] for r in drawn)
    shares = [n / len(drawn) for n in spent.values()]
    assert -sum(p * np.log(p) for p in shares) / np.log(3) == pytest.approx(0.9, abs=0.03)
    assert Counter(r["doc_id"] for r in drawn).keys() == set(range(400)) and spent["big"] == 300
    half = Counter(r["source"] for r in drawn if r["position"] < 0.5)
    assert all(abs(half[s] / sum(half.values()) - spent[s] / len(drawn)) < 0.08 for s in spent)
    limited = Counter(r["source"] for r in mix_sources(docs, entropy_share=1.0, max_repeats=3, block_tokens=100).collect())
    assert limited["small"] / 20 == pytest.approx(3, rel=0.1)
    totals = docs.groupBy("source").agg(F.sum(F.lit(10)).alias("tokens"))
    assert mixing_exponent(totals, 0.0, 4) == 1.0


def test_odd_documents_have_defined_results(spark, ranks):
    docs, labels = odd_documents(spark), spark.createDataFrame([(4, 1), (None, 0), (1, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    count = docs.count()
    lines = drop_shared_lines(docs)
    assert lines.count() == count and {(r["n_lines"], r["text"]) for r in lines.where("doc_id < 2").collect()} == {(1, "")}
    assert {r["component_id"] for r in simhash_groups(docs).where("doc_id IN (0, 1, 2)").collect()} == {0}
    assert simhash_groups(docs).count() == count
    assert {r["s"]["score"] for r in docs.where("doc_id < 3").select(quality_of("text", model).alias("s")).collect()} == {0.0}
    assert pack_documents(docs, ranks).agg(F.countDistinct("doc_id")).first()[0] == 6
    assert license_mentions(docs).count() == replace_personal_data(docs, "k").count() == count
    assert mix_sources(docs).select("doc_id", "text").distinct().count() == count - 1


def test_empty_tables_give_empty_results(spark, ranks):
    none = spark.createDataFrame([], DOCS)
    model = fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    for result in (drop_shared_lines(none), simhash_groups(none), none.select(quality_of("text", model)), license_mentions(none),
                   pack_documents(none, ranks), replace_personal_data(none, "k"), mix_sources(none)):
        assert result.count() == 0
