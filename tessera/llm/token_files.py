"""Token ids of documents in ORC files, in order of document id."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import token_ids


def _encoded(ranks_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of one file, each with the number of ids before it in this file."""
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [token_ids(ranks_path, text.as_py(), end_id) for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)])
            values = np.concatenate(ids).view(np.int32) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), shard, np.int32)), pa.array(before + ends[:-1]),
                 pa.array(np.diff(ends).astype(np.int32)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                ["doc_id", "shard", "offset", "n_tokens", "ids"])
            before += int(ends[-1])
    return run


def write_token_files(docs: DataFrame, path: str, ranks_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                      index_rows: int = 1000, stripe_bytes: int = 64 << 20) -> None:
    """Tokenize whole texts and write them as ORC files to the new folder ``path``, in ascending order of id.

    Columns: ``doc_id``; ``shard``, the number of its file in this order; ``offset``, how many ids precede
    the document in the file; ``n_tokens``; and ``ids``, ending with ``end_id``. ORC stores them as run-length coded whole
    numbers in stripes that tasks read in parallel. Every ``index_rows`` documents have an entry with their
    smallest and largest id and a Bloom filter, so a look-up skips the others.

    A null or empty text is only its end. Null ids come first, and rows with equal ids in an order fixed
    by their texts. Texts are sorted before they are tokenized, so each is encoded once.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    kind = rows.schema["doc_id"].dataType.simpleString()
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_encoded(ranks_path, end_id), f"doc_id {kind}, shard int, offset long, n_tokens int, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", index_rows)
     .option("orc.stripe.size", stripe_bytes).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files``: ``doc_id, start, n_tokens, ids``.

    ``start`` is the number of ids of all documents before them. It takes the totals of the files, which
    two narrow columns give; these are one row per file, so they are sent to every task. A filter on
    ``doc_id`` reaches the files' indexes.
    """
    files = spark.read.orc(path)
    totals = files.groupBy("shard").agg(F.max(F.col("offset") + F.col("n_tokens")).alias("size"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    return (files.join(F.broadcast(totals.select("shard", before.alias("before"))), "shard")
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids"))


def with_checksums(documents: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` of documents read back, with ``ids_crc32``: the CRC-32 of their ids.

    The ids count as little-endian unsigned 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            cuts, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<i4")
            sums = [crc32(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids")
            .mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long"))
