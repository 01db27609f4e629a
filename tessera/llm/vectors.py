"""Vector columns as matrices, and cluster centres fitted on a bounded sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether an array column is not null and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(values, width: int) -> np.ndarray:
    """Rows of a vector column as doubles; vectors shorter than ``width`` are padded with zeros."""
    out = np.zeros((len(values), width))
    for row, value in zip(out, values):
        row[:len(value)] = value
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny)


def sampled(rows: DataFrame, vector: str, sample_rows: int, width: int) -> np.ndarray:
    """At most ``sample_rows`` vectors on the driver, chosen by hash, so that every run picks the same."""
    picked = rows.select(vector).orderBy(F.xxhash64(vector)).limit(sample_rows).toPandas()
    return matrix(picked[vector], width)


def centres(rows: np.ndarray, count: int, rounds: int = 12, spherical: bool = False) -> np.ndarray:
    """k-means centres of ``rows``; with ``spherical``, rows are unit vectors and so are the centres."""
    found = rows[:: max(1, len(rows) // count)][:count].copy()
    for _ in range(rounds if len(rows) > count else 0):
        near = rows @ found.T - (0 if spherical else (found**2).sum(axis=1) / 2)
        home = near.argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, home, rows)
        sizes = np.bincount(home, minlength=len(found))
        fresh = sums / np.maximum(sizes, 1)[:, None]
        found[sizes > 0] = (unit(fresh) if spherical else fresh)[sizes > 0]
    return found
