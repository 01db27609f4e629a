"""The stages from raw documents to packed sequences, on whole tables and on odd rows."""

from __future__ import annotations


import numpy as np
import pytest

import corpus_pipeline
from tests.llm.test_documents import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def odd(spark):
    """Made up for the test: a near copy, repeated rows, repeated and missing ids, odd texts."""
    copied = prose(1, 400)
    rows = [(7, copied, "web"), (3, copied + " end", "b"), (9, prose(2, 50), "web"), (9, prose(2, 50), "web"), (9, copied, "web"),
            (None, prose(3, 50), None), (None, copied, None), (5, None, "b"), (6, "", "b"), (8, " \n\n", None), (4, prose(4, 30_000), "b")]
    return spark.createDataFrame([(i, t, None, s, len(t or "")) for i, t, s in rows], COLUMNS)


def test_one_row_of_each_near_duplicate_group_stays(spark, odd):
    kept = corpus_pipeline.drop_near_copies(spark, odd, "")
    assert kept.columns == odd.columns
    assert sorted((r["doc_id"] or 0, r["n_chars"]) for r in kept.collect()) == sorted(
        [(3, len(prose(1, 400)) + 4), (9, len(prose(2, 50))), (0, len(prose(3, 50))), (5, 0), (4, len(prose(4, 30_000)))])


def test_every_stage_takes_odd_and_empty_tables(spark, odd, small):
    for docs in (odd, odd.where("false")):
        count = docs.count()
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, small)
            assert out.count() >= (0 if name == "quality classifier" else min(count, 5))
            assert name == "packing" or out.schema.simpleString() == docs.schema.simpleString()


def test_every_stretch_of_sequences_has_the_target_weights(spark):
    """Documents made up for the test, whose words follow their source."""
    sources = ["large"] * 1200 + [f"small{i % 9}" for i in range(1800)]
    own = lambda i, source: " ".join(f"{source}{w}" for w in prose(i, 40).split())
    docs = spark.createDataFrame([(i, own(i, s), None, s, 0) for i, s in enumerate(sources)], COLUMNS)
    mixed = corpus_pipeline.mix(spark, docs, "")
    drawn = mixed.groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    assert len(drawn) == len(sources) and drawn.max() > 1
    pieces = corpus_pipeline.pack(spark, mixed, "").toPandas()
    starts = pieces[pieces["start"] == 0]
    assert (starts.groupby("doc_id").size() == drawn.sort_index()).all() and not starts.duplicated(["doc_id", "sequence_id"]).any()
    pieces["turn"] = pieces["sequence_id"].rank(method="dense")
    large, tenth = pieces["length"].where(pieces["doc_id"] < 1200, 0), pieces["turn"] * 10 // (pieces["turn"].max() + 1)
    share = large.groupby(tenth).sum() / pieces["length"].groupby(tenth).sum()
    assert len(share) == 10 and (abs(share - large.sum() / pieces["length"].sum()) < 0.2).all()


def test_packed_sequences_hold_the_kept_documents(spark, small):
    pieces = corpus_pipeline.run(spark, small).toPandas()
    assert (pieces.groupby("sequence_id")["length"].sum() <= 1024).all()
    labels = spark.read.parquet(f"{small}/labels.parquet").toPandas().set_index("doc_id")["quality"]
    packed = set(pieces["doc_id"])
    good, bad = set(labels.index[labels == 1]), set(labels.index[labels == 0])
    assert len(packed & bad) <= 0.1 * len(bad)
    assert len(packed & good) > 0.5 * len(good)
    assert all(np.frombuffer(x, "<u4").size == n for x, n in zip(pieces["ids"], pieces["length"]))
