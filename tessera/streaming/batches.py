"""What a stream has produced, kept as one folder per micro-batch, with old folders merged from time to time.

A micro-batch that is repeated after a failure replaces its own folder. Every ``MERGE_EVERY`` batches,
all rows so far are reduced and written to one further folder. Readers take the newest complete one and
the batches after it, so neither they nor the next merge read a batch of long ago again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.workspace import path_exists

MERGE_EVERY = 20
#: Names with a leading underscore are invisible to those who read the folder as plain Parquet.
MERGED = "_merged"


def _numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers of the complete folders ``prefix=NUMBER`` in ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(place):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(place)]
    return sorted(int(n.split("=")[1]) for n in names
                  if n.startswith(f"{prefix}=") and path_exists(spark, f"{path}/{n}/_SUCCESS"))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all batches, some already reduced, with ``batch``: the number of the latest they come from."""
    merged = _numbered(spark, f"{path}/{MERGED}", "upto")
    numbered = lambda folder, n: spark.read.parquet(folder).withColumn("batch", F.lit(n).cast("long"))
    done = merged[-1] if merged else -1
    newer = [n for n in _numbered(spark, path, "batch") if n > done]
    parts = [numbered(f"{path}/{MERGED}/upto={done}", done)] if merged else []
    if newer:
        found = spark.read.option("basePath", path).parquet(*[f"{path}/batch={n}" for n in newer])
        parts.append(found.withColumn("batch", F.col("batch").cast("long")))
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]


def write_batch(rows: DataFrame, path: str, batch_id: int, reduced: Callable[[DataFrame], DataFrame] | None = None,
                merge_every: int = MERGE_EVERY) -> None:
    """Store the rows of one micro-batch. ``reduced`` makes of the rows of several batches those of one."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    if reduced is not None and (batch_id + 1) % merge_every == 0:
        spark, target = rows.sparkSession, f"{path}/{MERGED}/upto={batch_id}"
        if not path_exists(spark, f"{target}/_SUCCESS"):
            reduced(read_batches(spark, path)).drop("batch").write.mode("overwrite").parquet(target)


def latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of each key the row of its latest batch."""
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    last = F.max_by(F.struct(*values), F.col("batch")).alias("last")
    return rows.groupBy(*keys).agg(last).select(*keys, *[F.col(f"last.{c}").alias(c) for c in values])
