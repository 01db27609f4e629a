"""How many members sets have in common, without a row for every pair of sets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of one bitmap of ``bitmap_construct_agg``, and how many of them are multiplied at a time.
BITMAP, SLICE = 4096, 512


def _side(rows: pd.DataFrame) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The sorted ids of the sets in ``rows``, and per part of the members a matrix with a bitmap for each set."""
    ids = np.unique(rows["id"].to_numpy())
    parts = {}
    for part, own in rows.groupby("part"):
        parts[part] = np.zeros((len(ids), BITMAP), np.uint8)
        parts[part][np.searchsorted(ids, own["id"])] = np.frombuffer(b"".join(own["bits"]), np.uint8).reshape(-1, BITMAP)
    return ids, parts


def _counted(keep: int):
    def run(blocks: tuple, rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        """Of two blocks of sets, each set's ``keep`` largest overlaps with the other block, and those wanted."""
        (a, left), (b, right) = (_side(rows[rows["block"] == block]) for block in blocks)
        common = np.zeros((len(a), len(b)), np.int64)
        for part in left.keys() & right.keys():
            for start in range(0, BITMAP, SLICE):
                x, y = (side[part][:, start:start + SLICE] for side in (left, right))
                if x.any() and y.any():
                    common += (np.unpackbits(x, axis=1).astype(np.float32)
                               @ np.unpackbits(y, axis=1).astype(np.float32).T).astype(np.int64)
        found = []
        for ids, others, counts in [(a, b, common), (b, a, common.T)][:1 if blocks[0] == blocks[1] else 2]:
            chosen = np.zeros(counts.shape, bool)
            np.put_along_axis(chosen, np.argsort(-counts, axis=1, kind="stable")[:, :keep], True, axis=1)
            asked = wanted[wanted["a"].isin(ids) & wanted["b"].isin(others)]
            chosen[np.searchsorted(ids, asked["a"]), np.searchsorted(others, asked["b"])] = True
            i, j = np.nonzero(chosen & (counts > 0))
            found.append(pd.DataFrame({"a": ids[i], "b": others[j], "common": counts[i, j]}))
        return pd.concat(found)
    return run


def largest_overlaps(sets: DataFrame, wanted: DataFrame, keep: int, block_sets: int = 1024) -> DataFrame:
    """Members in common of each set with others: ``a, b, common``, where that is above 0.

    ``sets`` has one row per set: a whole number ``id``, and ``members``, an array of distinct whole numbers.
    The result holds, for every set ``a``, at least the ``keep`` sets ``b`` with the largest overlap, ties to
    the smaller id, the set itself included, and every pair ``a, b`` of ids in ``wanted``.

    Sets become bitmaps and meet in units of two blocks of about ``block_sets`` sets, where overlaps are
    counted by matrix products. A unit returns ``keep`` rows a set and the wanted ones, so what is shuffled
    doesn't grow with the pairs of sets, even if all of them share a member.
    """
    blocks = -(-sets.count() // block_sets) or 1
    block = lambda column: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    unit = lambda one, other: [F.least(one, other).alias("left"), F.greatest(one, other).alias("right")]
    bitmaps = (sets.select("id", F.explode("members").alias("member"))
               .groupBy("id", F.bitmap_bucket_number("member").alias("part"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("member")).alias("bits")))
    placed = (bitmaps.withColumn("block", block("id")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .select("id", "part", "bits", "block", *unit("block", "other")))
    asked = wanted.select("a", "b", *unit(block("a"), block("b"))).distinct()
    kind = sets.schema["id"].dataType.simpleString()
    return (placed.groupBy("left", "right").cogroup(asked.groupBy("left", "right"))
            .applyInPandas(_counted(keep), f"a {kind}, b {kind}, common long"))
