"""From raw documents to packed training sequences.

The stages in order: documents of low quality go; lines that many documents share stay in one of
them; of near-duplicate documents one stays; sources are mixed to their target weights; the result
is packed into training sequences. Each stage reads what the one before it wrote, so a lost executor
or a restart costs one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.line_dedup import drop_shared_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.packing import pack_documents, shuffled
from tessera.llm.quality import fit_quality, quality_of
from tessera.llm.queries import RANKS
from tessera.llm.simhash import simhash_groups
from tessera.sources import read_table
from tessera.workspace import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, doesn't reject."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_of("text", model)["score"] >= 0.5)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines of 40 characters or more that 5 documents share stay in the last of them only."""
    return (drop_shared_lines(docs, min_chars=40, min_docs=5).select(*docs.columns)
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents the one with the smallest id stays, once.

    Ids may be repeated or null, so a document is known by its id and text; null ids come last.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("version"))
    groups = simhash_groups(docs.select("text", name.alias("copy")), shingle=3, radius=3, id_col="copy")
    first = stored(groups.where("copy = component_id").groupBy("copy").agg(F.count(F.lit(1)).alias("times")), "kept-documents")
    named = docs.withColumn("copy", name)
    once = named.join(first.where("times = 1"), "copy", "left_semi")
    repeated = named.join(first.where("times > 1"), "copy", "left_semi").dropDuplicates(["copy"])
    return once.union(repeated).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources gain weight; every document stays at least once."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1,024 tokens, as pieces of documents with their tokens.

    In order of their numbers, every stretch of sequences has about the target weights of the sources.
    """
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS), length=1024, end_id=0)
    return pieces.withColumn("sequence_id", shuffled(F.col("sequence_id")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("simhash near-dedup", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each stage's result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
