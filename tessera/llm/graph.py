"""Linked groups of rows: comparison blocks for large groups, and links within a block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def comparison_units(rows: DataFrame, key: list[str], item: str, block_rows: int, least: int = 2) -> DataFrame:
    """Deal the rows of each ``key`` group into units of at most about ``2 * block_rows`` rows.

    A group is cut into blocks by a hash of ``item``, and each pair of its blocks (a block with
    itself included) is one unit, named by ``key``, ``left`` and ``right``; ``block`` says which of
    the two a row belongs to. So two rows of a group meet in exactly one unit if they are in
    different blocks or in the unit ``left = right``, and no task holds a whole large group. Groups
    of fewer than ``least`` rows are left out: nothing in them can be compared.
    """
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least)
    blocks = F.ceil(F.col("size") / F.lit(block_rows)).cast("int")
    return (rows.join(sizes, key)
            .withColumn("block", F.pmod(F.xxhash64(item), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
            .drop("size", "other"))


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items, the smallest item reachable over the links ``a[i] - b[i]``."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(before, root):
            break
    return root
