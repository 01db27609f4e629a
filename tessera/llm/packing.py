"""Training sequences of fixed length, filled with documents that are lexically close."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tessera.llm.tokens import encoder, token_ids
from tessera.workspace import stored


#: BM25's usual constants: how soon repeats of a word stop counting, and how much length matters.
K1, B = 1.2, 0.75
#: So many of a document's neighbours are put in order at first, which nearly always fills its window.
NEAREST = 32
#: Into how many groups the second tokens of a topic are put.
SLOTS = 32
#: Numbers of sequences that one document fills start here, those of mixed ones at 0.
OWN = 1 << 62


class Statistics:
    """What BM25 knows of the whole corpus: its documents, their mean length and how many hold each token."""

    def __init__(self, docs: int, mean_tokens: float, spread: np.ndarray) -> None:
        self.mean_tokens, self.spread = mean_tokens, spread
        self.rarity = np.log1p((docs - spread + 0.5) / (spread + 0.5))
        # Tokens of one document match nothing, and those of more than half of all tell nothing apart.
        self.rarity[(spread < 2) | (2 * spread > docs) & (docs > 2)] = 0

    def weighed(self, rests: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every distinct informative token of every row: (row, token, BM25 weight), in this order."""
        tokens = np.frombuffer(b"".join(rests["terms"]), "<u4")
        counts = np.frombuffer(b"".join(rests["counts"]), "<u4")
        owner = np.repeat(np.arange(len(rests)), rests["terms"].str.len() // 4)
        size = rests["doc_tokens"].to_numpy() / self.mean_tokens
        weight = self.rarity[tokens] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * size)[owner])
        telling = weight > 0
        return owner[telling], tokens[telling], weight[telling]


class LexicalIndex:
    """BM25 over one shard: posting lists of every informative token of its whole documents."""

    def __init__(self, rests: pd.DataFrame, known: Statistics) -> None:
        owner, self.tokens, weight = known.weighed(rests)
        self.first = np.searchsorted(owner, np.arange(len(rests) + 1))
        by_token = np.argsort(self.tokens, kind="stable")
        self.held, self.gain = owner[by_token], weight[by_token]
        self.at = np.searchsorted(self.tokens[by_token], np.arange(len(known.spread) + 1))
        self.steps = np.arange(len(self.held))

    def keep(self, unused: np.ndarray) -> None:
        """Drop the postings of all other documents, so that later searches don't read them."""
        kept = unused[self.held]
        self.at = np.r_[0, np.cumsum(kept)][self.at]
        self.held, self.gain = self.held[kept], self.gain[kept]

    def neighbours(self, doc: int, unused: np.ndarray) -> Iterator[int]:
        """All unused documents that share an informative token with ``doc``, best first."""
        tokens = self.tokens[self.first[doc]:self.first[doc + 1]]
        start, size = self.at[tokens], self.at[tokens + 1] - self.at[tokens]
        ends = np.cumsum(size)
        postings = np.repeat(start - ends + size, size)
        postings += self.steps[:len(postings)]
        score = np.bincount(self.held[postings], self.gain[postings], len(unused))
        near = np.flatnonzero(unused & (score > 0))
        score = score[near]
        best = score >= (np.partition(score, -NEAREST)[-NEAREST] if len(near) > NEAREST else 0)
        for part in (best, ~best):
            yield from near[part][np.argsort(-score[part], kind="stable")].tolist()


def fill(docs: list[np.ndarray], copies: np.ndarray, index: LexicalIndex, length: int) -> list[tuple[int, int, int, int, int]]:
    """Lay documents end to end in windows of ``length`` tokens: (document, start, size, window, offset).

    A seed document opens a window and its nearest unused neighbours follow it, as many as there are.
    Only when none is left comes the next document in order, with its own neighbours. The one that
    reaches the end is cut there, and its rest opens the next window as its seed. So only the last
    window can be short.

    Rows of one document have the same number in ``copies``. Every document is laid down once before
    any comes again, and copies stay out of each other's windows and the adjoining ones as long as
    anything else is left.
    """
    turn, now = pd.Series(copies).groupby(copies).cumcount().to_numpy(), 0
    unused, last = np.ones(len(docs), bool), np.full(copies.max() + 1, -2)
    pieces, near, window, offset, indexed = [], iter(()), 0, 0, len(docs)
    for done in range(1, len(docs) + 1):
        doc, start = next((d for d in near if last[copies[d]] < window - 1), None), 0
        seed = offset == 0 or doc is None
        if doc is None:
            if not (unused & (turn == now)).any():
                now += 1
            left = np.flatnonzero(unused & (turn == now))
            before = last[copies[left]]
            doc = int(left[np.argmin(np.maximum(before, window - 2))])
        unused[doc] = False
        while start < len(docs[doc]):
            size = min(length - offset, len(docs[doc]) - start)
            pieces.append((doc, start, size, window, offset))
            start, offset = start + size, offset + size
            if offset == length:
                window, offset, seed = window + 1, 0, True
        last[copies[doc]] = pieces[-1][3]
        if seed:
            if len(docs) - done < 0.8 * indexed:
                indexed = len(docs) - done
                index.keep(unused)
            near = index.neighbours(doc, unused & (turn == now))
    return pieces


def _tokenized(ranks_path: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole windows of long documents are sequences of their own. What is left of each document is
        packed with others; with it go the distinct tokens of the whole document and their counts."""
        sequence = OWN + (TaskContext.get().partitionId() << 32)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = token_ids(ranks_path, text.as_py(), end_id)
                whole = len(ids) // length * length
                for s in range(0, whole, length):
                    rows.append((row, s, ids[s:s + length].tobytes(), len(ids), sequence, None, None))
                    sequence += 1
                if whole < len(ids):
                    terms, counts = np.unique(ids, return_counts=True)
                    rows.append((row, whole, ids[whole:].tobytes(), len(ids), None, terms.tobytes(), counts.astype("<u4").tobytes()))
            row, *columns = zip(*rows) if rows else [[]] * 7
            row = pa.array(row, pa.int64())
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(2).take(row), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["id", "deal", "start", "ids", "doc_tokens", "sequence_id", "terms", "counts"])
    return run


def _spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many of a task's documents hold each token."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch["terms"]), "<u4"), minlength=len(total))
        found[:len(total)] += total
        total = found
    yield pd.DataFrame({"token": np.flatnonzero(total), "docs": total[total > 0]})


def _topics(rests: pd.DataFrame, known: Statistics, least: int) -> np.ndarray:
    """A number for what each document is about: its most telling token, then a slot for the next one.

    Tokens that fewer than ``least`` documents hold count only where a document has no others: they
    would part it from all but a few of its neighbours.
    """
    owner, tokens, weight = known.weighed(rests)
    weight = np.where(known.spread[tokens] < least, weight * 1e-6, weight)
    top = np.zeros((2, len(rests)), np.int64)
    for turn in range(2):
        best = np.zeros(len(rests))
        np.maximum.at(best, owner, weight)
        at = np.flatnonzero((weight == best[owner]) & (weight > 0))[::-1]
        top[turn, owner[at]] = tokens[at] + 1  # of equal ones the first
        last = np.full(len(rests), -1)
        last[owner[at]] = at
        weight[last[last >= 0]] = 0
    return top[0] * SLOTS + top[1] % SLOTS


def _dealt(topics: pd.DataFrame, shard_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per topic, in order: its number, its first shard and how many shards it is split into.

    Topics lie side by side in shards of about ``shard_docs`` documents. A first token with more than
    that is cut by its second ones, and only what is still larger is split by a hash.
    """
    topics = topics.sort_values("topic")
    size = topics["docs"].to_numpy()
    token = topics["topic"].to_numpy() // SLOTS
    large = topics.groupby(token)["docs"].transform("sum").to_numpy() > shard_docs
    group = np.cumsum(np.r_[True, (token[1:] != token[:-1]) | large[1:]]) - 1
    sizes = np.bincount(group, size).astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    split = sizes > shard_docs
    first = np.where(split, starts, starts + sizes // 2) // shard_docs
    parts = np.where(split, (ends - 1) // shard_docs - first + 1, 1)
    return topics["topic"].to_numpy(), first[group], parts[group]


def _packed(length: int, most: int, known: Statistics):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by shard. A shard is packed when it ends, or as soon as it has ``most`` rows."""
        held, shard, number = [], None, 0

        def flush() -> pd.DataFrame:
            nonlocal held, number
            rests, held = pd.concat(held, ignore_index=True), []
            ids = [np.frombuffer(x, "<u4") for x in rests["ids"]]
            doc, start, size, window, offset = map(np.array, zip(*fill(ids, pd.factorize(rests["deal"])[0], LexicalIndex(rests, known), length)))
            out = rests.iloc[doc].reset_index(drop=True)
            out["ids"] = [ids[d][s:s + n].tobytes() for d, s, n in zip(doc, start, size)]
            out["start"] += start
            out["length"], out["offset"] = size, offset
            out["sequence_id"] = (int(shard) << 32) + number + window
            number += int(window[-1]) + 1
            return out[["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]]

        for batch in batches:
            for key, rows in batch.groupby("shard", sort=False):
                if key != shard:
                    if held:
                        yield flush()
                    shard, number = key, 0
                held.append(rows)
                if sum(map(len, held)) >= most:
                    yield flush()
        if held:
            yield flush()
    return run


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 1024, end_id: int = 0, shard_docs: int = 2000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole documents and pack them into sequences of ``length`` tokens.

    Returns one row per piece of a document: ``id_col``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (its tokens as little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Every document ends with ``end_id``; a null text
    is empty. Every token lies in one piece, and only the last sequence of a shard or part can be short. Repeated
    rows are packed as often as they come.

    Whole windows of long documents become sequences of their own. The rests are dealt by content into
    shards of about ``shard_docs`` documents: those with the same most telling tokens, by BM25 over the
    whole corpus, lie together, and only a topic too large for a shard is split by a hash. In a shard,
    a seed document's nearest unused neighbours fill its window, but never a copy of a row in it or in
    the window before, unless nothing else is left. Rows repeated so often that a shard
    grows far beyond its size are packed in several parts. ``ranks_path`` names a rank file every
    executor can read, beside the tokenizer's JSON file.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(id_col, text_col, F.lit("shard")).alias("deal"))
    tokens = stored(rows.mapInArrow(_tokenized(ranks_path, length, end_id),
                                    f"id {kind}, deal long, start long, ids binary, doc_tokens long, sequence_id long, "
                                    "terms binary, counts binary"), "tokens", compression="zstd")
    rests = tokens.where("sequence_id IS NULL").drop("sequence_id")
    count, mean = rests.agg(F.count(F.lit(1)), F.avg("doc_tokens")).first()
    found = (rests.select("terms").mapInPandas(_spread, "token long, docs long")
             .groupBy("token").agg(F.sum("docs").alias("docs")).toPandas())  # at most the vocabulary
    spread = np.zeros(encoder(ranks_path).n_vocab + end_id + 1, np.int64)
    spread[found["token"].to_numpy(np.int64)] = found["docs"].to_numpy(np.int64)
    known = Statistics(count, mean or 1.0, spread)
    least = shard_docs // 20

    def topics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            topic, docs = np.unique(_topics(batch, known, least), return_counts=True)
            yield pd.DataFrame({"topic": topic, "docs": docs})

    def sharded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(names, _topics(batch, known, least))
            batch["shard"] = first[at] + batch["deal"].to_numpy() % parts[at]
            yield batch

    if count > shard_docs:
        sizes = (rests.select("terms", "counts", "doc_tokens").mapInPandas(topics, "topic long, docs long")
                 .groupBy("topic").agg(F.sum("docs").alias("docs")).toPandas())  # at most SLOTS times the vocabulary
        names, first, parts = _dealt(sizes, shard_docs)
        dealt = rests.mapInPandas(sharded, f"id {kind}, deal long, start long, ids binary, doc_tokens long, "
                                           "terms binary, counts binary, shard long")
    else:
        dealt = rests.withColumn("shard", F.lit(0).cast("long"))
    mixed = (dealt.repartition("shard").sortWithinPartitions("shard", "id", "start", "doc_tokens")
             .mapInPandas(_packed(length, 2 * shard_docs, known), f"id {kind}, start long, length long, ids binary, "
                                                                  "doc_tokens long, sequence_id long, offset long"))
    whole = tokens.where("sequence_id IS NOT NULL").select(
        "id", "start", F.lit(length).cast("long").alias("length"), "ids", "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))
    return whole.union(mixed).withColumnRenamed("id", id_col)


def shuffled(sequence_id: Column) -> Column:
    """Another number for each sequence, no two alike, whose order has nothing to do with what it holds.

    Numbers of packed sequences follow their topics; in the new order every stretch holds all of them.
    """
    for _ in range(3):
        sequence_id = sequence_id.bitwiseXOR(F.shiftleft(sequence_id, 13))
        sequence_id = sequence_id.bitwiseXOR(F.shiftrightunsigned(sequence_id, 7))
        sequence_id = sequence_id.bitwiseXOR(F.shiftleft(sequence_id, 17))
    return sequence_id
