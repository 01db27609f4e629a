"""Listings of the data files under a folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def file_inventory(spark: SparkSession, path: str, threads: int = 32) -> DataFrame:
    """One row per non-empty data file anywhere under ``path``: path (a URI), file_name, size_bytes.

    Files whose names start with ``_`` or ``.`` are left out; those inside folders named so are listed.
    Only the file system is asked, for up to ``threads`` folders at a time; contents are never read. Spark's
    own file index would skip such folders and files still being copied. A missing path raises.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def listed(folder) -> tuple[list, list[tuple[str, str, int]]]:
        folders, files = [], []
        for entry in fs.listStatus(folder):
            place = entry.getPath()
            name = place.getName()
            if entry.isDirectory():
                folders.append(place)
            elif entry.getLen() > 0 and not name.startswith(("_", ".")):
                files.append((place.toUri().toString(), name, entry.getLen()))
        return folders, files

    rows, waiting = [], [root]
    with ThreadPoolExecutor(threads) as pool:
        while waiting:
            found = list(pool.map(listed, waiting))
            waiting = [folder for folders, _ in found for folder in folders]
            rows += [file for _, files in found for file in files]
    return spark.createDataFrame(rows, "path string, file_name string, size_bytes bigint")
