"""Tokenizers and word counts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.functions import clean_tokens, lower_word_runs, split_word_tokens, whitespace_tokens
from tessera.jobs import words as jobs
from tessera.plans import words as plan
from tests.compare import assert_matches_sql, rows

LINE = '"Hi, hi end.'


def _tokens(spark, fn, text):
    return spark.createDataFrame([(text,)], "t string").select(fn(F.col("t")).alias("x")).first()["x"]


def test_four_tokenizers_disagree_as_intended(spark):
    assert _tokens(spark, whitespace_tokens, LINE) == ['"Hi,', "hi", "end."]
    assert _tokens(spark, clean_tokens, LINE) == ["Hi", "hi"]
    assert _tokens(spark, split_word_tokens, LINE) == ["", "hi", "hi", "end"]
    assert _tokens(spark, lower_word_runs, LINE) == ["hi", "hi", "end"]


@pytest.mark.parametrize("text,want", [("", [""]), (",,, ", []), ("\t", []), ("a b", ["a", "b"]),
                                       ("Café!", ["caf"]), (" x", ["", "x"]), ("x\n", ["x"])])
def test_split_words_keeps_only_a_leading_empty_word(spark, text, want):
    assert _tokens(spark, split_word_tokens, text) == want


def _java_split(text):
    """The split rule written out in plain Python, for comparison."""
    if text == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_words_equals_plain_rule_on_whole_table(spark, medium):
    lines = spark.read.parquet(f"{medium}/text_lines.parquet").where(F.col("line").isNotNull())
    got = Counter(w for r in lines.select(split_word_tokens(F.col("line")).alias("w")).collect() for w in r["w"])
    want = Counter(w for r in lines.select("line").collect() for w in _java_split(r["line"]))
    assert got == want


def test_clean_tokens_drop_words_with_punctuation_or_carriage_return(spark):
    assert _tokens(spark, clean_tokens, "it's a-b (ok) *x* end.\r café\tgo") == ["ok", "x", "go"]
    assert _tokens(spark, clean_tokens, "CR\r") == []


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_counts_match_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_matches_sql(jobs.word_count(spark, folder), folder, plan.WORD_COUNT_SQL)
    assert_matches_sql(jobs.clean_word_count(spark, folder), folder, plan.CLEAN_WORD_COUNT_SQL)
    assert_matches_sql(jobs.top_words(spark, folder), folder, plan.TOP_WORDS_SQL)


def test_top_words_order_and_ties(spark):
    lines = spark.createDataFrame([("b a c",), ("c b",), (None,), ("",)], "line string")
    assert rows(plan.top_words(lines, k=2)) == [("b", 2), ("c", 2)]
    assert sorted(rows(plan.word_count(lines))) == [("a", 1), ("b", 2), ("c", 2)]
