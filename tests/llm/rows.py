"""Small invented tables for the training-data operators."""

from __future__ import annotations

DOCS = "doc_id long, text string, source string, size int, row string, id int, tokens int"


def documents(spark, texts, sources=None):
    """Documents numbered from 0; the last four columns clash with names that operators use inside."""
    return spark.createDataFrame([(i, t, (sources or {}).get(i, "web"), 1, "x", 2, 3) for i, t in enumerate(texts)], DOCS)


def odd_documents(spark):
    """Made up for the test: null, empty, blank, very long and repeated texts, null ids and sources."""
    long = "Some words of a long text. " * 20_000
    rows = [(0, None, "web"), (1, "", "web"), (2, " \n\t\n", None), (3, long, "web"), (4, "same words here now", "b"),
            (4, "same words here now", "b"), (5, "same words here now", "b"), (None, "text without id", "b"), (None, None, None)]
    return spark.createDataFrame([(*r, 1, "x", 2, 3) for r in rows], DOCS)
