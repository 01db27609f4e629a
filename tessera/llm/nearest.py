"""Exact top-k inner products over a pivot-distance index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import centres, matrix, sampled, usable
from tessera.workspace import stored

#: Rows of one annulus that a query compares at once.
STEP = 256


def _lifted(rows: np.ndarray, top: float) -> np.ndarray:
    """One more component gives every row the squared length ``top``, so that among them the largest
    inner product with a query is the smallest distance to it."""
    return np.column_stack([rows, np.sqrt(np.maximum(0.0, top - (rows**2).sum(axis=1)))])


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(0.0, square))


def _keyed(pivots: np.ndarray, width: int, top: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            far = _distances(_lifted(matrix(batch["vector"], width), top), pivots)
            batch["pivot"] = far.argmin(axis=1).astype(np.int32)
            batch["distance"] = far.min(axis=1)
            yield batch
    return run


def _best(lengths: np.ndarray, top: float, gap: np.ndarray) -> np.ndarray:
    """The largest inner product possible at a distance of at least ``gap``, with an allowance for rounding."""
    return (lengths + top - np.maximum(0.0, gap) ** 2) / 2 * (1 + 1e-9) + 1e-3


def _routed(pivots: np.ndarray, width: int, top: float, rings: pd.DataFrame, nearest_only: bool):
    pivot, low, high = (rings[c].to_numpy() for c in ("pivot", "low", "high"))
    lengths = lambda x: (x**2).sum(axis=1)[:, None]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The annuli that may hold a better score than a query has; the first time, only the nearest."""
        for batch in batches if len(pivot) else ():
            x = matrix(batch["vector"], width)
            away = _distances(np.column_stack([x, np.zeros(len(x))]), pivots)[:, pivot]
            gap = np.maximum(low - away, away - high)
            first = np.lexsort((away, np.maximum(gap, 0)), axis=1)[:, 0]
            visit = np.arange(len(pivot)) == first[:, None]
            if not nearest_only:
                visit = ~visit & (_best(lengths(x), top, gap) >= batch["floor"].to_numpy()[:, None])
            row, ring = np.nonzero(visit)
            out = batch.iloc[row].reset_index(drop=True)
            out["pivot"], out["ring"], out["away"] = pivot[ring], rings["ring"].to_numpy()[ring], away[row, ring]
            yield out
    return run


def _searched(width: int, top: float, k: int):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """Each query takes slices of the sorted annulus, nearest distance first, until none can help."""
        rows = rows.sort_values(["distance", "id"])
        ids, x, distance = rows["id"].to_numpy(), matrix(rows["vector"], width), rows["distance"].to_numpy()
        own, q = queries["id"].to_numpy(), matrix(queries["vector"], width)
        floor, away, lengths = queries["floor"].to_numpy().copy(), queries["away"].to_numpy(), (q**2).sum(axis=1)
        score = np.full((len(q), k), -np.inf)
        found = np.full((len(q), k), np.iinfo(np.int64).max)
        starts = np.arange(0, len(x), STEP)
        if not len(starts) or not len(q):
            return pd.DataFrame({"query": [], "id": [], "score": []})
        low, high = distance[starts], distance[np.minimum(starts + STEP, len(x)) - 1]
        gap = np.maximum(0.0, np.maximum(low - away[:, None], away[:, None] - high))
        order = gap.argsort(axis=1, kind="stable")
        for turn in range(len(starts)):
            part = order[:, turn]
            open_ = _best(lengths, top, gap[np.arange(len(q)), part]) >= floor
            if not open_.any():
                break
            for s in np.unique(part[open_]):
                who, span = np.flatnonzero(open_ & (part == s)), slice(starts[s], starts[s] + STEP)
                new = q[who] @ x[span].T
                new[own[who][:, None] == ids[span]] = -np.inf
                both = np.concatenate([score[who], new], axis=1)
                names = np.concatenate([found[who], np.broadcast_to(ids[span], new.shape)], axis=1)
                pick = np.lexsort((names, -both), axis=1)[:, :k]
                score[who], found[who] = np.take_along_axis(both, pick, 1), np.take_along_axis(names, pick, 1)
                floor[who] = np.maximum(floor[who], score[who, -1])
        at, rank = np.nonzero(np.isfinite(score))
        return pd.DataFrame({"query": own[at], "id": found[at, rank], "score": score[at, rank].astype(np.int64)})
    return run


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5, pivots: int = 32, rings: int = 8,
                       sample_rows: int = 4096, block_rows: int = 4096, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, exact, its own id left out.

    Both tables hold a long id and an array of whole numbers; shorter arrays count as if padded with
    zeros, and inner products must stay below 2^53. Rows whose id or vector is null, or whose vector
    holds a null, take no part. Returns ``query_id, rank`` (from 1), ``id_col, score``; equal scores
    go to the smaller id, and repeated ids compete like any other rows. A repeated query row counts once.

    Every vector is keyed by its nearest pivot and its distance to it. The pivots are cluster centres
    of at most ``sample_rows`` vectors. Each pivot's distances are cut into ``rings`` annuli. A query
    first searches the annulus nearest to it, which gives it a k-th best score; the triangle
    inequality then rules out the annuli that cannot beat that score, and the rest are searched in
    sorted slices with the same test. Annuli and queries meet in blocks of at most about
    ``block_rows``. Of equal vectors, ``k`` rows with other ids than the query's are enough. So at most ``k`` rows
    of one id and the ``2 * k`` with the smallest ids are indexed.
    """
    def read(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return df.where(F.col("id").isNotNull() & usable("vector"))

    first = lambda df, by, count: (df.withColumn("copy", F.row_number().over(Window.partitionBy(*by).orderBy("id")))
                                   .where(F.col("copy") <= count).drop("copy"))
    rows = stored(first(first(read(vectors), ["vector", "id"], k), ["vector"], 2 * k), "vectors")
    asked = read(queries).dropDuplicates(["id", "vector"])
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    width, top = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    longest = asked.agg(F.max(F.size("vector"))).first()[0]
    width, top = max(width or 1, longest or 1), float(top or 0.0)
    sample = _lifted(sampled(rows, "vector", sample_rows, width), top)
    centre = centres(sample, pivots) if len(sample) else np.zeros((1, width + 1))
    index = stored(rows.mapInPandas(_keyed(centre, width, top), "id long, vector array<double>, pivot int, distance double"),
                   "pivot-index")
    cuts = index.groupBy("pivot").agg(F.percentile_approx("distance", [i / rings for i in range(1, rings)]).alias("cuts"))
    index = index.join(F.broadcast(cuts), "pivot").withColumn(
        "ring", F.size(F.filter("cuts", lambda c: c < F.col("distance")))).drop("cuts")
    annuli = (index.groupBy("pivot", "ring").agg(F.min("distance").alias("low"), F.max("distance").alias("high"),
                                                 F.count(F.lit(1)).alias("size"))
              .orderBy("pivot", "ring").toPandas())  # at most pivots * rings rows

    def visit(asked: DataFrame, nearest_only: bool) -> DataFrame:
        routed = stored(asked.mapInPandas(_routed(centre, width, top, annuli, nearest_only),
                                          "id long, vector array<double>, floor double, pivot int, ring int, away double"),
                        "routed-queries")
        sizes = annuli[["pivot", "ring", "size"]]
        plan = (asked.sparkSession.createDataFrame(sizes if len(sizes) else [], "pivot int, ring int, size long")
                .join(routed.groupBy("pivot", "ring").agg(F.count(F.lit(1)).alias("asked")), ["pivot", "ring"])
                .select("pivot", "ring", F.ceil(F.col("size") / block_rows).cast("int").alias("slots"),
                        F.ceil(F.col("asked") / block_rows).cast("int").alias("turns")))
        place = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        key = ["pivot", "ring", "slot", "turn"]
        held = index.join(F.broadcast(plan), ["pivot", "ring"]).withColumn("slot", place("slots")).withColumn("turn", every("turns"))
        sent = routed.join(F.broadcast(plan), ["pivot", "ring"]).withColumn("turn", place("turns")).withColumn("slot", every("slots"))
        return (held.select(*key, "id", "vector", "distance").groupBy(*key)
                .cogroup(sent.select(*key, "id", "vector", "floor", "away").groupBy(*key))
                .applyInPandas(_searched(width, top, k), "query long, id long, score long"))

    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("id"))
    ranked = lambda df: df.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    first = stored(ranked(visit(asked.withColumn("floor", F.lit(float("-inf"))), True)), "first-scores")
    floors = first.where(F.col("rank") == k).select(F.col("query").alias("id"), F.col("score").cast("double").alias("floor"))
    rest = visit(asked.join(floors, "id", "left").select("id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")),
                 False)
    return ranked(first.drop("rank").union(rest)).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")
