"""Merging the small files of a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.workspace import fresh_path


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The columns a table is partitioned by, in order."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def partition_files(spark: SparkSession, table: str) -> DataFrame:
    """Per partition its rows (``records``), data files (``files``) and their bytes (``size_bytes``)."""
    keys = partition_columns(spark, table)
    per_file = (spark.table(table).select(*keys, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
                .groupBy(*keys, "file").agg(F.count(F.lit(1)).alias("records"), F.max("size").alias("size")))
    return per_file.groupBy(*keys).agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("files"),
                                       F.sum("size").alias("size_bytes"))


def _content(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per partition the number of rows and a sum of row hashes, which no order of rows changes."""
    plain = [F.to_json(F.struct(c)) if rows.schema[c].dataType.typeName() == "map" else F.col(c) for c in rows.columns]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*plain).cast("decimal(38,0)")).alias("hashes"))


def _literal(value) -> str:
    return "null" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def compact_table(spark: SparkSession, table: str, file_bytes: int = 128 << 20) -> list[str]:
    """Merge the files of every partition that has more than its size needs; returns the new folders.

    Afterwards such a partition has at most its size divided by ``file_bytes``, rounded up, files. Its rows
    are the same as before, each as often as before.

    The merged files are written to a new folder and compared with the old ones. Only then is each
    partition pointed to its new place, in one step of the catalog. A run that is stopped leaves
    every partition either as it was or merged, and the next run merges the rest. The old files stay where
    they are, for readers that still use them.
    """
    keys = partition_columns(spark, table)
    if not keys:
        raise ValueError(f"{table} has no partitions")
    needed = F.greatest(F.ceil(F.col("size_bytes") / file_bytes), F.lit(1)).cast("int")
    loose = partition_files(spark, table).withColumn("needed", needed).where(F.col("files") > F.col("needed"))
    plan = loose.select(*keys, "needed").collect()  # one row per partition to merge, as the catalog holds them
    if not plan:
        return []
    todo = spark.createDataFrame(plan, loose.select(*keys, "needed").schema).withColumnsRenamed({k: f"_{k}" for k in keys})
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_{k}"))
    source = spark.table(table)
    rows = source.join(todo, match)
    slot = F.pmod(F.xxhash64(*[c for c in source.columns if source.schema[c].dataType.typeName() != "map"]), F.col("needed"))
    path = fresh_path(spark, "merged")
    (rows.withColumn("_slot", slot).repartition(*keys, "_slot").select(*source.columns)
     .write.partitionBy(*keys).parquet(path))
    merged = spark.read.schema(source.schema).parquet(path)
    old, new = _content(rows.select(*source.columns), keys), _content(merged, keys)
    if not old.exceptAll(new).isEmpty() or not new.exceptAll(old).isEmpty():
        raise RuntimeError(f"merged files of {table} differ from the rows they replace; the table is unchanged")
    jvm = spark.sparkContext._jvm
    folder = lambda file: jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)).getParent().toString()
    places = {tuple(r[k] for k in keys): folder(r["file"])
              for r in merged.groupBy(*keys).agg(F.min("_metadata.file_path").alias("file")).collect()}
    for values, place in places.items():
        spec = ", ".join(f"`{k}` = {_literal(v)}" for k, v in zip(keys, values))
        spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {_literal(place)}")
    spark.catalog.refreshTable(table)
    return list(places.values())
