"""Report scripts: run a set of analyses and write each one as a delimited result folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sinks.text import write_delimited
from tessera.sources.text import read_lines


def write_reports(spark: SparkSession, results: dict[str, DataFrame], folder: str, sep: str = ",",
                  concurrency: int = 4) -> DataFrame:
    """Write each result to ``folder/<name>`` as delimited text (bags as ``{(a,b)}``), failing if a
    target exists, and return one row per folder: report and rows, the lines read back.

    The writes are independent Spark jobs; ``concurrency`` of them are submitted at once from
    threads so small jobs share the cluster instead of running one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        done = [pool.submit(write_delimited, df, f"{folder}/{name}", sep) for name, df in results.items()]
        for job in done:
            job.result()
    counts = [read_lines(spark, f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("report"), "rows") for name in results]
    return reduce(DataFrame.unionByName, counts)
