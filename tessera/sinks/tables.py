"""Catalog tables: plain, partitioned and bucketed loads, row counts and cleanup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tessera.sources.text import read_delimited


def load_table(df: DataFrame, table: str) -> None:
    """Replace the rows of ``table`` (created if absent) with those of ``df``."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def load_table_from_file(spark: SparkSession, path: str, schema: StructType, table: str, sep: str = ",",
                         null_tokens: tuple[str, ...] = ("",)) -> DataFrame:
    """Create the table's database if absent, then replace the table's rows with those of the
    delimited file(s) at ``path``, typed by the declared positional ``schema``. Returns the table."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    load_table(read_delimited(spark, path, schema, sep, null_tokens), table)
    return spark.table(table)


def _not_empty(df: DataFrame, key: str) -> Column:
    """A partition column that raises on an empty text."""
    if df.schema[key].dataType != StringType():
        return F.col(key)
    fail = F.raise_error(F.lit(f"empty text in partition column {key}")).cast("string")
    return F.when(F.col(key) == "", fail).otherwise(F.col(key)).alias(key)


def write_partitioned(df: DataFrame, table: str, by: str | list[str], files_per_partition: int | None = None) -> None:
    """Write ``df`` into ``table`` partitioned by ``by``, replacing only the partitions present.

    A new table is created with the ``by`` columns last. An existing one is overwritten by
    position with dynamic partition overwrite, which the session setting controls for
    ``insertInto``; the setting is restored afterwards. A null value goes to the default partition. An
    empty text would be read back as null from there, so it fails the write.

    Rows are rebalanced by the partition values before the write: adaptive execution sizes the
    writer tasks from the shuffle's real statistics, merging small values into one task and
    splitting a hot value (a city holding a third of the rows) over several tasks and files.
    ``files_per_partition`` instead fixes the spread: each value goes to that many tasks by a hash
    of the whole row, which is deterministic, so a retried task receives the rows of its first
    attempt.
    """
    spark = df.sparkSession
    keys = [by] if isinstance(by, str) else list(by)
    ordered = df.select(*[c for c in df.columns if c not in keys], *[_not_empty(df, c) for c in keys])
    if files_per_partition:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in ordered.columns]), F.lit(files_per_partition))
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        ordered = ordered.repartition(tasks, *keys, salt)
    else:
        ordered = ordered.hint("rebalance", *keys)
    if not spark.catalog.tableExists(table):
        ordered.write.format("parquet").partitionBy(*keys).saveAsTable(table)
        return
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def write_bucketed(df: DataFrame, table: str, by: str, buckets: int = 4) -> None:
    """Replace ``table`` with ``df`` hashed into ``buckets`` buckets on ``by``.

    Grouping or joining the table on ``by`` then needs no shuffle; the shuffle happens once, at
    load. Rows are rebalanced on ``by`` into a multiple of ``buckets`` tasks (at least the session's
    shuffle partitions). Spark's bucket of a row is its hash modulo ``buckets``, so every task holds
    rows of a single bucket and writes one file. Adaptive execution splits a hot key's task into
    several files of the same bucket and merges tiny tasks. A bucketed read runs one task per
    bucket, so choose ``buckets`` from the table size (about one bucket per GB) for large tables.
    """
    spark = df.sparkSession
    per_bucket = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets))
    (df.hint("rebalance", buckets * per_bucket, by).write.mode("overwrite").format("parquet")
     .bucketBy(buckets, by).saveAsTable(table))


def table_row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per table: ``table_name`` (the given label) and ``row_count``."""
    counts = [spark.table(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(label).alias("table_name"), "row_count") for label, t in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def reset_tables(spark: SparkSession, database: str, drop: bool = False) -> DataFrame:
    """Empty every table of ``database``, or drop them and the database; list what remains.

    Views, temporary ones of the session included, hold no rows of their own and stay as they are.
    """
    if drop:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
        return spark.sql("SHOW DATABASES")
    tables = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary and t.tableType != "VIEW"]
    for name in tables:
        spark.sql(f"TRUNCATE TABLE {database}.`{name}`")
    return spark.sql(f"SHOW TABLES IN {database}").where(F.col("tableName").isin(tables) & ~F.col("isTemporary"))
