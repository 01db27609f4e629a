"""Near-duplicate vectors: spherical k-means cells, then cosines in bounded blocks within a cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import comparison_units, local_roots
from tessera.llm.vectors import centres, matrix, sampled, unit, usable
from tessera.operators import connected_components
from tessera.workspace import stored

#: Allowance for rounding when a vector is placed in neighbouring cells.
SLACK = 1e-6
#: Rows in a cell below which smaller cells save nothing, and comparisons that take as long as moving a row.
CELL_ROWS, MOVE = 500, 1000


def _cells_of(rows: np.ndarray, centre: np.ndarray, threshold: float) -> np.ndarray:
    """For each unit vector and cell, whether the vector is placed there."""
    apart = np.sqrt(np.maximum(0, 2 - 2 * centre @ centre.T))
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) / 2 + SLACK
    near = rows @ centre.T
    home = near.argmax(axis=1)
    return near[np.arange(len(near)), home][:, None] - near <= reach * apart[home] + SLACK


def fitted_centres(sample: np.ndarray, rows: int, threshold: float) -> tuple[np.ndarray, float]:
    """Centres of as many cells as make the least work for ``rows`` vectors like those of the sample, and the
    comparisons to expect. More rows get more cells, unless the vectors are so spread that most would lie
    near many borders."""
    best, least, count = None, np.inf, 1
    while best is None or count <= min(len(sample) / 8, rows / CELL_ROWS):
        centre = centres(sample, count, spherical=True)
        share = _cells_of(sample, centre, threshold).mean(axis=0)
        pairs = rows**2 * (share**2).sum() / 2
        work = pairs + MOVE * rows * share.sum()
        if work < least:
            best, least = (centre, pairs), work
        elif count > 16:
            break
        count *= 4
    return best


def _placed(centre: np.ndarray, width: int, threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inside = _cells_of(unit(matrix(batch["vector"], width)), centre, threshold)
            row, cell = np.nonzero(inside)
            out = batch.iloc[row].reset_index(drop=True)
            out["cell"] = cell.astype(np.int32)
            places = np.packbits(inside, axis=1)
            out["places"] = [places[i].tobytes() for i in row]
            yield out
    return run


def _compared(width: int, threshold: float, tile: int = 512, step: int = 1 << 16):
    def run(unit_key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links of one unit, each counted only in the first cell that holds both of its vectors."""
        cell, split = unit_key[-3], unit_key[-2] != unit_key[-1]
        x = unit(matrix(rows["vector"], width))
        places, block = np.frombuffer(b"".join(rows["places"]), np.uint8).reshape(len(x), -1), rows["block"].to_numpy()
        earlier = places & np.packbits(np.arange(8 * places.shape[1]) < cell)
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for start in range(0, len(x), tile):
            i, j = np.nonzero(x[start:start + tile] @ x[start:].T >= threshold)
            i, j = i + start, j + start
            keep = (i < j) & (block[i] != block[j] if split else True)
            i, j = i[keep], j[keep]
            for part in range(0, len(i), step):
                a, b = i[part:part + step], j[part:part + step]
                first = ~(earlier[a] & earlier[b]).any(axis=1)
                left.append(a[first])
                right.append(b[first])
        i, j = np.concatenate(left), np.concatenate(right)
        copies, n = rows["copies"].to_numpy(), len(x)
        links = np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
        nodes = rows["node"].to_numpy()
        found = links > 0
        return pd.DataFrame({"node": nodes[found], "links": links[found].astype(np.int64),
                             "to": nodes[local_roots(n, i, j)][found]})
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.98, cells: int | None = None, sample_rows: int = 8192,
                 block_rows: int = 2048, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``; keep one of each linked group.

    Returns per row: ``id_col``, ``n_links`` (other vectors linked to it directly), ``component_id``
    (smallest id reachable over links, its own included) and ``kept`` (whether it is that one).

    Spherical k-means centres, fitted on at most ``sample_rows`` vectors, define the cells; every
    vector is assigned. Unless ``cells`` is given, their number grows with the rows, up to an eighth of the sample. Two vectors this close that lie in different cells cannot both be far from
    the border, so the nearer one is also placed in the other's cell, and no link is missed. Equal
    vectors are compared once. Large cells are dealt into bounded units of matrix products, which
    return link counts and one link per vector, never pairs.

    A row without an id or a label, or whose vector is null, zero or holds null or non-finite
    components, links with nothing and is kept. Shorter vectors count as if padded with zeros.
    Repeated rows are copies that link with each other.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    live = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector")
                      & F.exists("vector", lambda x: x != 0))
    classes = stored(live.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    count, width = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    width = max(width, 1)
    sample = unit(sampled(classes, "vector", sample_rows, width))
    if not len(sample):
        centre = np.eye(1, width)
    else:
        centre = centres(sample, cells, spherical=True) if cells else fitted_centres(sample, count, threshold)[0]
    kinds = {f.name: f.dataType.simpleString() for f in classes.schema}
    placed = classes.mapInPandas(_placed(centre, width, threshold),
                                 ", ".join(f"{k} {v}" for k, v in kinds.items()) + ", cell int, places binary")
    units = comparison_units(stored(placed, "vector-cells"), ["label", "cell"], "node", block_rows)
    found = stored(units.groupBy("label", "cell", "left", "right")
                   .applyInPandas(_compared(width, threshold), "node long, links long, to long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node")
    named = (classes.join(linked, "node", "left")
             .select("label", "vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "node").alias("root")))
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    named = named.join(smallest, "root").select("label", "vector", "links", "component")
    alone = F.col("id").isNull()
    return (rows.join(named, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col),
                    F.when(alone, 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
                    F.when(~alone, F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
