"""Near-duplicate documents by SimHash fingerprints compared as vertical bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import comparison_units, local_roots
from tessera.operators import connected_components
from tessera.workspace import stored

BITS = 64
ALL = np.uint64(2**64 - 1)
#: Words hashed at a time, so that a very long text needs little memory.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: bit i is 1 if over half of the shingle hashes have it.

    Words are split at ASCII white space and lower-cased in A-Z. Shingles are runs of ``shingle``
    words, repeats included; fewer words make one shingle, and no words make fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    ones, total = np.zeros(BITS, np.int64), len(words) - shingle + 1
    for start in range(0, total, CHUNK):
        stop = min(start + CHUNK, total)
        runs = zip(*(words[start + i:stop + i] for i in range(shingle)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64, stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) of unsigned 64-bit fingerprints that differ in at most ``radius`` bits.

    Fingerprints are stored as 64 bit planes, 64 fingerprints to a machine word. For each query the
    differing bits of 64 fingerprints at once are added up by carry-save counters, which start so
    far below their limit that they overflow just beyond the radius. A block of 64 is abandoned as
    soon as all its counters have overflowed.
    """
    n = len(prints)
    bits = np.zeros((-(-n // 64) * 64, BITS), np.uint8)
    bits[:n] = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T).view(np.uint64)
    flips = np.where(bits[:n] == 1, ALL, np.uint64(0))
    width = max(1, int(radius).bit_length())
    query, word = (x.ravel() for x in np.indices((n, planes.shape[1])))
    keep = word >= query // 64
    query, word = query[keep], word[keep]
    counters = [np.full(len(query), ALL if (2**width - 1 - radius) >> i & 1 else np.uint64(0)) for i in range(width)]
    over = np.zeros(len(query), np.uint64)
    for bit in range(BITS):
        carry = planes[bit][word] ^ flips[query, bit]
        for i, count in enumerate(counters):
            counters[i], carry = count ^ carry, count & carry
        over |= carry
        if bit % 8 == 7:
            alive = over != ALL
            query, word, over = query[alive], word[alive], over[alive]
            counters = [count[alive] for count in counters]
    near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lane = np.nonzero(near)
    i, j = query[at], word[at] * 64 + lane
    keep = (j > i) & (j < n)
    return i[keep], j[keep]


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])
    return run


def _links(radius: int, rows_at_once: int):
    def compare(held: list[pd.DataFrame]) -> pd.DataFrame:
        prints = np.unique(np.concatenate([x["print"].to_numpy() for x in held]))
        root = local_roots(len(prints), *close_pairs(prints.view(np.uint64), radius))
        linked = root != np.arange(len(prints))
        return pd.DataFrame({"a": prints[linked], "b": prints[root[linked]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by unit; whole units are compared together, small ones many at a time."""
        held, count = [], 0
        for batch in batches:
            unit = batch[["bucket", "left", "right"]].to_numpy()
            ends = np.flatnonzero((unit[1:] != unit[:-1]).any(axis=1)) + 1
            cuts, last = [0, *ends, len(batch)], unit[0]
            for start, stop in zip(cuts, cuts[1:]):
                fresh = start > 0 or not held or (unit[start] != before).any()
                if fresh and count >= rows_at_once:
                    yield compare(held)
                    held, count = [], 0
                held.append(batch.iloc[start:stop])
                count += stop - start
            before = unit[-1]
        if held:
            yield compare(held)
    return run


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text",
                   parts: int = 5, block_rows: int = 1024) -> DataFrame:
    """Fingerprint every document and group those linked by fingerprints at most ``radius`` bits apart.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id``: the smallest id reachable over
    links, a document's own included. Null and empty texts have fingerprint 0 and link like any
    other; repeated rows come back as often as they came; a null id is never a component's id unless
    the component has no other.

    Fingerprints are compared once each, however many documents share one. Two that differ in at
    most ``radius`` bits agree in at least ``parts - radius`` of ``parts`` bit ranges, so every pair
    meets in the bucket of some such combination of ranges: no link is missed. Buckets hold distinct
    fingerprints only, and large ones are dealt into bounded units.
    """
    if not 0 <= radius < parts:
        raise ValueError("parts must exceed radius")
    prints = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
                    .mapInArrow(_fingerprints(shingle), f"id {docs.schema[id_col].dataType.simpleString()}, print long"),
                    "fingerprints")
    distinct = prints.select("print").distinct()
    edges = np.linspace(0, BITS, parts + 1).round().astype(int)
    masks = [sum((1 << int(edges[p + 1])) - (1 << int(edges[p])) for p in chosen)
             for chosen in combinations(range(parts), parts - radius)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    buckets = distinct.select("print", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)]))
        .alias("bucket"))
    units = comparison_units(buckets, ["bucket"], "print", block_rows)
    links = (units.select("bucket", "left", "right", "print").repartition("bucket", "left", "right")
             .sortWithinPartitions("bucket", "left", "right")
             .mapInPandas(_links(radius, block_rows), "a long, b long"))
    groups = connected_components(links)
    grouped = (prints.groupBy("print").agg(F.min("id").alias("first"))
               .join(groups.withColumnRenamed("node", "print"), "print", "left")
               .withColumn("component", F.coalesce("component", "print")))
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(first, "component").select("print", "component_id")
    return prints.join(named, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"),
                                              "component_id")
