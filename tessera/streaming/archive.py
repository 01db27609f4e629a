"""An archive of topic records: each record once, however often it is delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from tessera.schemas import RECORDS
from tessera.workspace import path_exists

ARCHIVE = StructType([*RECORDS.fields]).add("day", DateType())
PLACE = ["topic", "partition", "offset"]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records with their ``day``, the calendar date of ``ts`` in UTC."""
    return spark.read.schema(ARCHIVE).parquet(path).select(*ARCHIVE.names)


def add_to_archive(records: DataFrame, path: str) -> None:
    """Add the records that the archive at ``path`` doesn't hold yet, partitioned by topic and day.

    Copies of a record share its time, so only the days that occur among ``records`` are searched for
    them: these come to the driver, one value per calendar day. Records
    without a time are a day of their own. Nothing has to be remembered between
    calls, and a call that broke off can be repeated.
    """
    spark = records.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    new = records.dropDuplicates(PLACE).withColumn("day", day)
    if path_exists(spark, path):
        days = [r["day"] for r in records.select(day.alias("day")).distinct().collect()]
        same_day = F.col("day").isin([d for d in days if d]) | (F.lit(None in days) & F.col("day").isNull())
        held = read_archive(spark, path).where(same_day).select(*PLACE)
        new = new.join(held, PLACE, "left_anti")
    new.select(*ARCHIVE.names).hint("rebalance", "topic", "day").write.mode("append").partitionBy("topic", "day").parquet(path)


def start_archive(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive every record of a stream."""
    return (records.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, n: add_to_archive(batch, path))
            .trigger(**(trigger or {"availableNow": True})).start())
