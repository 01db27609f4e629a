"""The operators applied to the whole tables of a folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chat import collapse_snapshots
from tessera.llm.licenses import license_mentions
from tessera.llm.line_dedup import drop_shared_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.nearest import top_inner_products
from tessera.llm.packing import pack_documents
from tessera.llm.quality import fit_quality, quality_of
from tessera.llm.simhash import simhash_groups
from tessera.llm.surrogates import replace_personal_data
from tessera.llm.token_files import read_token_files, with_checksums, write_token_files
from tessera.llm.vector_dedup import near_vectors
from tessera.llm.vectors import usable
from tessera.sources import read_table
from tessera.workspace import fresh_path

#: Rank file of the tokenizer, in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_50k.tiktoken"


def held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its lines, those dropped because others share them, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, min_chars=40, min_docs=5).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"), threshold=0.98)


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations without their earlier snapshots, as training text."""
    return collapse_snapshots(read_table(spark, folder, "conversations"))


def private_data(spark: SparkSession, folder: str, key: str = "tessera") -> DataFrame:
    """Documents with personal data and secrets replaced by stand-ins."""
    return replace_personal_data(read_table(spark, folder, "documents"), key)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training mix draws from each source, in which pass and at which position."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "tokens", "pass", "position")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one, in whole numbers of 1/256."""
    rows = read_table(spark, folder, "embeddings").where(usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("embedding"))
    return top_inner_products(rows.where("vec_id % 50 = 0"), rows, k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, by a model that has seen no label of the held-out third."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_of("text", model).alias("quality"))
            .select("doc_id", "held_out", "quality.score", (F.col("quality.score") >= 0.5).cast("int").alias("predicted"),
                    "quality.bad_lines"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    pieces = pack_documents(read_table(spark, folder, "documents"), ranks, length=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and short notices of every document."""
    return license_mentions(read_table(spark, folder, "documents"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of three-word shingles at most 3 bits apart."""
    groups = simhash_groups(read_table(spark, folder, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents tokenized into ORC files; from these, each one's place, length and checksum."""
    path = fresh_path(spark, "token-files")
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    write_token_files(read_table(spark, folder, "documents"), path, ranks, end_id=2)
    return with_checksums(read_token_files(spark, path))
