"""Global top-k with a full, deterministic order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``.

    Sort and limit stay adjacent so Spark plans a ``TakeOrderedAndProject``: every partition keeps
    its own k best rows and only those reach the final merge, so no task ever holds more than
    k rows per input partition. ``order`` must break every tie for the answer to be repeatable.
    """
    return df.orderBy(*order).limit(k)
