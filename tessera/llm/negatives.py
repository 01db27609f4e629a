"""Hard negatives: rows of other labels that score almost as high as an anchor's positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import usable
from tessera.workspace import stored

#: Dimensions whose subset sums one table holds: a byte of their bits is an index into it.
GROUP = 8
#: Rows scored at once against a block of anchors.
TILE = 2048
#: The sums of the bits of each byte, as a matrix that turns eight numbers into their 256 subset sums.
SUBSETS = np.arange(256)[:, None] >> np.arange(GROUP) & 1


def _packed(width: int, planes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole numbers as bit planes: bit b of eight neighbouring components is one byte."""
        for batch in batches:
            x = np.zeros((len(batch), width), np.int64)
            for row, vector in zip(x, batch["vector"]):
                row[:len(vector)] = vector
            bits = (x[:, None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8)
            batch["planes"] = [row.tobytes() for row in np.packbits(bits, axis=2, bitorder="little")]
            yield batch.drop(columns="vector")
    return run


def _unpacked(planes: pd.Series, groups: int) -> np.ndarray:
    return np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1, groups)


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Inner products of all anchors with the rows, tile by tile: (rows, scores of each row by anchor).

    Both are bit planes (row, plane, group), in two's complement. Each anchor has a table of the 256
    subset sums of every eight components. A byte of a row's plane picks the sum of those it has a bit
    for, and the sums of its planes are shifted and added up. The highest plane is the sign's and counts
    negative.
    """
    planes, groups = anchors.shape[1:]
    weight = np.r_[1 << np.arange(planes - 1), -(1 << planes - 1)]
    bits = np.unpackbits(anchors, axis=2, bitorder="little").astype(np.int64)
    whole = np.einsum("p,apd->ad", weight, bits)
    tables = [SUBSETS @ whole[:, g * GROUP:(g + 1) * GROUP].T for g in range(groups)]
    for start in range(0, len(rows), TILE):
        tile = slice(start, min(start + TILE, len(rows)))
        total = np.zeros((tile.stop - start, len(anchors)), np.int64)
        for plane in reversed(range(planes)):
            part = sum(tables[g][rows[tile, plane, g]] for g in range(groups))
            total = (total << 1) + part if plane < planes - 1 else -part
        yield tile, total


def _first(score: np.ndarray, ids: np.ndarray, found: np.ndarray, k: int) -> np.ndarray:
    """Of the places ``found`` the first ``k`` by falling score, equal ones by id."""
    if len(found) > k:
        found = found[score[found] >= np.partition(score[found], -k)[-k]]
    return found[np.lexsort((ids[found], -score[found]))[:k]]


def _positives(groups: int, k: int):
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        """The best rows of each anchor's own label, in one block."""
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        out = []
        if len(rows) and len(anchors):
            own = list(zip(anchors["anchor"], anchors["id"], anchors["label"]))
            for tile, scores in exact_scores(_unpacked(anchors["planes"], groups), _unpacked(rows["planes"], groups)):
                for a, (anchor, name, label) in enumerate(own):
                    found = _first(scores[:, a], ids[tile], np.flatnonzero((labels[tile] == label) & (ids[tile] != name)), k)
                    out += zip([anchor] * len(found), ids[tile][found].tolist(), scores[found, a].tolist())
        return pd.DataFrame(out, columns=["anchor", "id", "score"])
    return run


def _negatives(groups: int, k: int, low: int, high: int):
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        """For each anchor and positive, the best rows of other labels within the bounds, in one block."""
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        out = []
        if len(rows) and len(anchors):
            own = list(zip(anchors["anchor"], anchors["label"], anchors["positives"]))
            for tile, scores in exact_scores(_unpacked(anchors["planes"], groups), _unpacked(rows["planes"], groups)):
                for a, (anchor, label, positives) in enumerate(own):
                    score, other = 100 * scores[:, a], labels[tile] != label
                    for place, positive in enumerate(positives):
                        within = other & (low * positive <= score) & (score <= high * positive)
                        found = _first(scores[:, a], ids[tile], np.flatnonzero(within), k)
                        out += zip([anchor] * len(found), [place] * len(found), ids[tile][found].tolist(), scores[found, a].tolist())
        return pd.DataFrame(out, columns=["anchor", "place", "id", "score"])
    return run


def _in_blocks(rows: DataFrame, anchors: DataFrame, row_blocks: int, anchor_blocks: int, score: Callable, result: str) -> DataFrame:
    """Every block of rows meets every block of anchors in one task."""
    dealt = lambda columns, blocks: F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = rows.withColumn("r", dealt(["id", "planes"], row_blocks)).withColumn("a", every(anchor_blocks))
    asked = anchors.withColumn("r", every(row_blocks)).withColumn("a", dealt(["anchor"], anchor_blocks))
    return held.groupBy("r", "a").cogroup(asked.groupBy("r", "a")).applyInPandas(
        lambda left, right: score(left.drop(columns=["r", "a"]), right), result)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   block_rows: int = 8192, block_anchors: int = 512, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each anchor and positive, the rows of other labels that score just below the positive.

    ``vectors`` holds arrays of whole numbers, and ``anchors`` says which of its rows are anchors. A row's
    score is its inner product with the anchor. An anchor's positives are its ``positives`` highest scored
    other rows of its label; the negatives of each are the ``negatives`` highest scored rows of other
    labels with ``low`` to ``high`` percent of the positive's score. Equal scores go to the smaller id.
    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.

    Scores are exact and cover every row. Vectors are kept as bit planes, a fraction of their size, and
    scored by tables of subset sums (``exact_scores``). Blocks of anchors meet blocks of rows, each of
    which returns its few best, so no task holds all rows of a label.

    Rows without an id, a label or a vector, or whose vector holds a null, take no part. Shorter vectors
    count as if padded with zeros. Rows of one id count one by one, but none is a positive of an anchor
    with its id; equal anchors count once.
    """
    live = (vectors.withColumn("_anchor", F.coalesce(anchors, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    F.col(vector_col).alias("vector"), "_anchor")
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector")))
    live = live.withColumn("vector", F.col("vector").cast("array<long>"))
    width, least, most = live.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    groups = max(1, -(-(width or 1) // GROUP))
    planes = 1 + max(int(most or 0).bit_length(), int(-(least or 0) - 1).bit_length() if (least or 0) < 0 else 0)
    packed = stored(live.mapInPandas(_packed(groups * GROUP, planes), "id long, label long, _anchor boolean, planes binary"), "bit-planes")
    rows = packed.drop("_anchor")
    asked = stored(packed.where("_anchor").drop("_anchor").distinct().withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    blocks = lambda df, size: max(1, -(-df.count() // size))
    row_blocks, anchor_blocks = blocks(rows, block_rows), blocks(asked, block_anchors)

    def best(found: DataFrame, key: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    own = stored(best(_in_blocks(rows, asked, row_blocks, anchor_blocks, _positives(groups, positives),
                                 "anchor long, id long, score long"), ["anchor"], positives), "positives")
    scores = own.groupBy("anchor").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("positives"))
    other = best(_in_blocks(rows, asked.join(scores, "anchor"), row_blocks, anchor_blocks, _negatives(groups, negatives, low, high),
                            "anchor long, place int, id long, score long"), ["anchor", "place"], negatives)
    named = own.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (other.join(named, ["anchor", "place"]).join(asked.select("anchor", F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
